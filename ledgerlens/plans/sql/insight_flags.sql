-- uses: business_scorecard
-- The four advice findings and the margin they use.
SELECT business_id, net < 0 AS loss, expense_ratio >= 0.85 AS high_cost,
       expense_ratio >= 0.70 AND expense_ratio < 0.85 AS moderate_cost,
       net > 0 AND expense_ratio < 0.70 AS healthy,
       CASE WHEN revenue > 0 THEN net::DOUBLE / revenue::DOUBLE ELSE 0.0 END AS profit_margin
FROM business_scorecard
