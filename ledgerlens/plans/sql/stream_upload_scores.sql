-- uses: upload_checks, clean_ledger
-- Every accepted upload graded as if it were its business's whole ledger.
SELECT upload_id, business_id, lines, revenue, expense,
       CASE WHEN revenue > expense AND ratio < 0.7 THEN 'Low Risk'
            WHEN revenue > expense AND ratio <= 0.9 THEN 'Moderate Risk' ELSE 'High Risk' END AS risk_level,
       CASE WHEN revenue > expense AND ratio < 0.8 THEN 'Good' WHEN revenue > expense THEN 'Fair' ELSE 'Poor' END AS credit_level
FROM (
  SELECT *, CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE ELSE 1.0 END AS ratio
  FROM (
    SELECT u.upload_id, u.business_id, count(c.entry_id) AS lines,
           coalesce(sum(c.amount) FILTER (WHERE c.category = 'revenue'), 0) AS revenue,
           coalesce(sum(c.amount) FILTER (WHERE c.category = 'expense'), 0) AS expense
    FROM (SELECT DISTINCT upload_id, business_id FROM upload_checks WHERE accepted) AS u
    LEFT JOIN clean_ledger AS c USING (upload_id) GROUP BY 1, 2
  ) AS sums
) AS graded
