-- uses: clean_ledger
-- Identical lines recorded on two or more entries of a business.
SELECT business_id, txn_date, category, amount, description,
       count(*) AS copies, count(DISTINCT upload_id) AS uploads
FROM clean_ledger
GROUP BY business_id, txn_date, category, amount, description
HAVING count(*) >= 2
