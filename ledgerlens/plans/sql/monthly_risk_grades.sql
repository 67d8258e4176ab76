-- uses: monthly_summary
-- Risk and credit grades of each business month.
SELECT business_id, month, expense_ratio,
       CASE WHEN net > 0 AND expense_ratio < 0.7 THEN 'Low Risk'
            WHEN net > 0 AND expense_ratio <= 0.9 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_level,
       CASE WHEN net > 0 AND expense_ratio < 0.8 THEN 'Good' WHEN net > 0 THEN 'Fair' ELSE 'Poor' END AS credit_level
FROM (SELECT *, CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE ELSE 1.0 END AS expense_ratio
      FROM monthly_summary) AS m
