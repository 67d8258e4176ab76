-- uses: ledger_totals
-- Totals, expense ratio, grades, cash flow and position of every business.
SELECT business_id, revenue, expense, net, expense_ratio,
       CASE WHEN net > 0 AND expense_ratio < 0.7 THEN 'Low Risk'
            WHEN net > 0 AND expense_ratio <= 0.9 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_level,
       CASE WHEN net > 0 AND expense_ratio < 0.8 THEN 'Good' WHEN net > 0 THEN 'Fair' ELSE 'Poor' END AS credit_level,
       CASE WHEN net > 0 THEN 'positive' WHEN net < 0 THEN 'negative' ELSE 'break_even' END AS cash_flow,
       CASE WHEN net >= 0 THEN 'surplus' ELSE 'deficit' END AS position
FROM (SELECT *, CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE ELSE 1.0 END AS expense_ratio
      FROM ledger_totals) AS t
