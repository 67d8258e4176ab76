-- uses: clean_ledger, upload_checks, expense_head_totals, expense_heads
-- Monthly totals per business and expense head, with the head's overall rank.
SELECT h.business_id, h.head, h.month, h.total, e.rank
FROM (
  SELECT c.business_id, CASE WHEN list_contains(u.names, 'Description') THEN c.description ELSE 'expense' END AS head,
         date_trunc('month', c.txn_date)::DATE AS month, sum(c.amount) AS total
  FROM clean_ledger c JOIN upload_checks u USING (upload_id)
  WHERE c.category = 'expense' AND c.txn_date IS NOT NULL
  GROUP BY 1, 2, 3
) AS h JOIN expense_heads e ON e.business_id = h.business_id AND e.head = h.head
