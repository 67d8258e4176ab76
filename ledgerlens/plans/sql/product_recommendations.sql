-- uses: insight_flags, business_scorecard
-- Two lender products per business.
WITH t AS (
  SELECT f.business_id,
         CASE WHEN f.loss OR lower(s.risk_level) LIKE 'high%' THEN ['overdraft', 'invoice_financing']
              WHEN f.moderate_cost OR lower(s.credit_level) = 'fair' THEN ['working_capital_loan', 'credit_line']
              ELSE ['term_loan', 'equipment_finance'] END AS products
  FROM insight_flags f JOIN business_scorecard s USING (business_id)
)
SELECT business_id, 1 AS position, products[1] AS product FROM t
UNION ALL SELECT business_id, 2, products[2] FROM t
