-- uses: business_scorecard
-- Risk grade of each business.
SELECT business_id, risk_level FROM business_scorecard
