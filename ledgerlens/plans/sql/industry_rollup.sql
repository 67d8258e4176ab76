-- uses: business_scorecard
-- Per-industry totals and grade counts.
SELECT b.industry, count(*) AS businesses, sum(s.revenue) AS revenue, sum(s.expense) AS expense,
       sum(s.net) AS net, count(*) FILTER (WHERE s.risk_level = 'High Risk') AS high_risk,
       count(*) FILTER (WHERE s.credit_level = 'Poor') AS poor_credit,
       count(*) FILTER (WHERE s.net < 0) AS in_deficit
FROM business_scorecard s LEFT JOIN businesses b USING (business_id)
GROUP BY 1
