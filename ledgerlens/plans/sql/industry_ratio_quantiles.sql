-- uses: business_scorecard
-- Quartiles of expense ratio and margin per registered industry, each the value at position ceil(q * n).
WITH v AS (
  SELECT b.industry, s.expense_ratio AS r,
         CASE WHEN s.revenue > 0 THEN s.net::DOUBLE / s.revenue::DOUBLE ELSE 0.0 END AS m
  FROM business_scorecard s LEFT JOIN businesses b USING (business_id)
), g AS (
  SELECT industry, count(*) AS n, list_sort(list(r)) AS rs, list_sort(list(m)) AS ms FROM v GROUP BY industry
)
SELECT industry, n,
       rs[ceil(0.25 * n)::INT] AS ratio_q25, rs[ceil(0.5 * n)::INT] AS ratio_q50, rs[ceil(0.75 * n)::INT] AS ratio_q75,
       ms[ceil(0.25 * n)::INT] AS margin_q25, ms[ceil(0.5 * n)::INT] AS margin_q50, ms[ceil(0.75 * n)::INT] AS margin_q75
FROM g
