-- uses: monthly_risk_grades
-- Months whose risk grade differs from the previous observed month.
SELECT business_id, month, previous_month, previous_risk, risk_level,
       (CASE risk_level WHEN 'Low Risk' THEN 0 WHEN 'Moderate Risk' THEN 1 ELSE 2 END)
         > (CASE previous_risk WHEN 'Low Risk' THEN 0 WHEN 'Moderate Risk' THEN 1 ELSE 2 END) AS worsened
FROM (
  SELECT business_id, month, risk_level,
         lag(month) OVER (PARTITION BY business_id ORDER BY month) AS previous_month,
         lag(risk_level) OVER (PARTITION BY business_id ORDER BY month) AS previous_risk
  FROM monthly_risk_grades
) AS g
WHERE previous_month IS NOT NULL AND risk_level <> previous_risk
