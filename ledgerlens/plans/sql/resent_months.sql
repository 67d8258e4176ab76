-- uses: clean_ledger
-- Every file after the first that covers a business month, compared with the file before it as multisets of lines.
WITH lines AS (
  SELECT business_id, upload_id, date_trunc('month', txn_date)::DATE AS month, txn_date, category, amount, description, count(*) AS n
  FROM clean_ledger WHERE txn_date IS NOT NULL GROUP BY ALL
),
files AS (
  SELECT *, lag(upload_id) OVER (PARTITION BY business_id, month ORDER BY uploaded_at, upload_id) AS previous_upload_id
  FROM (SELECT DISTINCT business_id, month, upload_id FROM lines)
  JOIN (SELECT DISTINCT upload_id, uploaded_at FROM uploads) AS u USING (upload_id)
),
sizes AS (SELECT business_id, upload_id, month, sum(n) AS n FROM lines GROUP BY ALL),
shared AS (
  SELECT f.upload_id, f.month, f.business_id, sum(least(b.n, a.n)) AS kept
  FROM files AS f
  JOIN lines AS b ON b.upload_id = f.upload_id AND b.month = f.month AND b.business_id = f.business_id
  JOIN lines AS a ON a.upload_id = f.previous_upload_id AND a.business_id = f.business_id AND a.txn_date = b.txn_date
    AND a.category = b.category AND a.amount = b.amount AND a.description IS NOT DISTINCT FROM b.description
  GROUP BY ALL
)
SELECT f.upload_id, f.month, f.business_id, f.previous_upload_id, coalesce(kept, 0) AS kept,
       now.n - coalesce(kept, 0) AS added, old.n - coalesce(kept, 0) AS removed
FROM files AS f
JOIN sizes AS now ON now.upload_id = f.upload_id AND now.month = f.month AND now.business_id = f.business_id
JOIN sizes AS old ON old.upload_id = f.previous_upload_id AND old.month = f.month AND old.business_id = f.business_id
LEFT JOIN shared AS s ON s.upload_id = f.upload_id AND s.month = f.month AND s.business_id = f.business_id
