-- uses: industry_comparison
-- Businesses per registered industry, metric and status.
SELECT b.industry, c.metric, c.status, count(*) AS businesses
FROM industry_comparison c LEFT JOIN businesses b USING (business_id)
GROUP BY 1, 2, 3
