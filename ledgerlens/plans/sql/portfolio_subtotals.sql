-- uses: monthly_summary, risk_level
-- Totals for all choices of columns among industry, risk level and month.
SELECT grouping(industry) = 0 AS by_industry, grouping(risk_level) = 0 AS by_risk, grouping(month) = 0 AS by_month,
       industry, risk_level, month, count(DISTINCT business_id) AS businesses,
       sum(revenue) AS revenue, sum(expense) AS expense, sum(net) AS net
FROM monthly_summary JOIN risk_level USING (business_id)
LEFT JOIN (SELECT business_id, industry FROM businesses) AS b USING (business_id)
GROUP BY CUBE (industry, risk_level, month)
