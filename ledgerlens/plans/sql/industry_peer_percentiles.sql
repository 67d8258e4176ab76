-- uses: industry_comparison
-- Rank and percentile among industry peers for expense ratio and margin.
WITH v AS (
  SELECT c.business_id, b.industry,
         max(value) FILTER (WHERE metric = 'Expense Ratio') AS rv,
         max(value) FILTER (WHERE metric = 'Profit Margin') AS mv
  FROM industry_comparison c JOIN businesses b USING (business_id)
  WHERE c.norm IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, count(*) OVER (PARTITION BY industry) AS peers,
         rank() OVER (PARTITION BY industry ORDER BY rv) AS ratio_rank,
         rank() OVER (PARTITION BY industry ORDER BY mv) AS margin_rank
  FROM v
)
SELECT business_id, industry, peers, ratio_rank,
       CASE WHEN peers > 1 THEN (ratio_rank - 1)::DOUBLE / (peers - 1) ELSE 0.0 END AS ratio_pct,
       margin_rank,
       CASE WHEN peers > 1 THEN (margin_rank - 1)::DOUBLE / (peers - 1) ELSE 0.0 END AS margin_pct
FROM r
