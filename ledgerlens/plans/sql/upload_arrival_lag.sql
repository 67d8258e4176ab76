-- uses: clean_ledger
-- Days from transaction date to loading per business: median and 90th percentile (value at position ceil(q * n)), largest, and lines over 90 days.
WITH lags AS (
  SELECT business_id, date_diff('day', txn_date, loaded_at::DATE) AS lag
  FROM clean_ledger WHERE txn_date IS NOT NULL
), g AS (
  SELECT business_id, count(*) AS dated_lines, list_sort(list(lag)) AS ls, max(lag) AS max_lag_days,
         count(*) FILTER (WHERE lag > 90) AS late_lines
  FROM lags GROUP BY business_id
)
SELECT business_id, dated_lines, ls[ceil(0.5 * dated_lines)::INT]::INT AS median_lag_days,
       ls[ceil(0.9 * dated_lines)::INT]::INT AS p90_lag_days, max_lag_days::INT AS max_lag_days, late_lines
FROM g
