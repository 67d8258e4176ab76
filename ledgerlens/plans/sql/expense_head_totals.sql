-- uses: clean_ledger, upload_checks
-- Total per business and expense head (the description; 'expense' when the upload has no Description column).
SELECT business_id, head, sum(amount) AS total
FROM (
  SELECT c.business_id, CASE WHEN list_contains(u.names, 'Description') THEN c.description ELSE 'expense' END AS head,
         c.amount
  FROM clean_ledger c JOIN upload_checks u USING (upload_id)
  WHERE c.category = 'expense'
) AS h
WHERE head IS NOT NULL
GROUP BY 1, 2
