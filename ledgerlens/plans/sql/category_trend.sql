-- uses: clean_ledger
-- Total per business, month key and clean category.
SELECT business_id, strftime(txn_date, '%Y-%m') AS month_key, category, sum(amount) AS total
FROM clean_ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
