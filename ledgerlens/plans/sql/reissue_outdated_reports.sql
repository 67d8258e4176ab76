-- uses: clean_ledger
-- Requests whose business had other revenue or expense then than now, with both sums and grades.
WITH sums AS (
  SELECT r.request_id, r.business_id,
         count(*) FILTER (WHERE l.loaded_at <= r.requested_at) AS lines_then,
         coalesce(sum(l.amount) FILTER (WHERE l.category = 'revenue' AND l.loaded_at <= r.requested_at), 0) AS rt,
         coalesce(sum(l.amount) FILTER (WHERE l.category = 'expense' AND l.loaded_at <= r.requested_at), 0) AS et,
         coalesce(sum(l.amount) FILTER (WHERE l.category = 'revenue'), 0) AS rn,
         coalesce(sum(l.amount) FILTER (WHERE l.category = 'expense'), 0) AS en
  FROM report_requests r JOIN clean_ledger l USING (business_id)
  GROUP BY 1, 2
), ratios AS (
  SELECT *, CASE WHEN rt > 0 THEN et::DOUBLE / rt::DOUBLE ELSE 1 END AS qt,
         CASE WHEN rn > 0 THEN en::DOUBLE / rn::DOUBLE ELSE 1 END AS qn
  FROM sums WHERE lines_then > 0 AND (rt <> rn OR et <> en)
)
SELECT request_id, business_id, rt::DECIMAL(28,2) AS revenue_then, et::DECIMAL(28,2) AS expense_then,
       CASE WHEN rt > et AND qt < 0.7 THEN 'Low Risk' WHEN rt > et AND qt <= 0.9 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_then,
       CASE WHEN rt > et AND qt < 0.8 THEN 'Good' WHEN rt > et THEN 'Fair' ELSE 'Poor' END AS credit_then,
       rn::DECIMAL(28,2) AS revenue_now, en::DECIMAL(28,2) AS expense_now,
       CASE WHEN rn > en AND qn < 0.7 THEN 'Low Risk' WHEN rn > en AND qn <= 0.9 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_now,
       CASE WHEN rn > en AND qn < 0.8 THEN 'Good' WHEN rn > en THEN 'Fair' ELSE 'Poor' END AS credit_now
FROM ratios
