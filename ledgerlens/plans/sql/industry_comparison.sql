-- uses: business_scorecard
-- Expense ratio and margin of each registered business against its industry's norms.
WITH base AS (
  SELECT s.business_id, CASE WHEN s.revenue <> 0 THEN s.expense::DOUBLE / s.revenue::DOUBLE ELSE 0.0 END AS ratio,
         CASE WHEN s.revenue <> 0 THEN s.net::DOUBLE / s.revenue::DOUBLE ELSE 0.0 END AS margin,
         n.expense_ratio AS nr, n.profit_margin AS nm
  FROM business_scorecard s JOIN businesses b USING (business_id)
  LEFT JOIN industry_norms n ON n.industry = b.industry
)
SELECT business_id, 'Expense Ratio' AS metric, ratio AS value, nr AS norm,
       CASE WHEN nr IS NULL THEN NULL WHEN ratio <= nr THEN 'Good' WHEN ratio <= nr * 1.1 THEN 'Average' ELSE 'High' END AS status
FROM base
UNION ALL
SELECT business_id, 'Profit Margin', margin, nm,
       CASE WHEN nm IS NULL THEN NULL WHEN margin >= nm THEN 'Good' WHEN margin >= nm * 0.9 THEN 'Average' ELSE 'Low' END
FROM base
