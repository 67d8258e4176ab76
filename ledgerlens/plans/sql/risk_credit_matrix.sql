-- uses: business_scorecard
-- Businesses and totals by registered industry, risk level and credit level.
SELECT b.industry, s.risk_level, s.credit_level, count(*) AS businesses,
       sum(s.revenue) AS revenue, sum(s.expense) AS expense
FROM business_scorecard s LEFT JOIN businesses b USING (business_id)
GROUP BY 1, 2, 3
