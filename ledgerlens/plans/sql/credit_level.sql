-- uses: business_scorecard
-- Credit grade of each business.
SELECT business_id, credit_level FROM business_scorecard
