-- uses: clean_ledger
-- Totals per business month and category over all loads; loads are counted per business month.
SELECT business_id, month, category, total, lines, loads, last_load
FROM (
  SELECT business_id, date_trunc('month', txn_date)::DATE AS month, category, sum(amount) AS total, count(*) AS lines
  FROM clean_ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
) AS t
JOIN (
  SELECT business_id, date_trunc('month', txn_date)::DATE AS month, count(DISTINCT loaded_at::DATE) AS loads,
         max(loaded_at::DATE) AS last_load
  FROM clean_ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2
) AS m USING (business_id, month)
