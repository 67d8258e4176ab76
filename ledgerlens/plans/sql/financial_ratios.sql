-- uses: ledger_totals
-- Expense ratio, profit margin and expense percentage, with fallbacks when revenue <= 0.
SELECT business_id,
       CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE ELSE 1.0 END AS expense_ratio,
       CASE WHEN revenue > 0 THEN net::DOUBLE / revenue::DOUBLE ELSE 0.0 END AS profit_margin,
       CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE * 100 ELSE 0.0 END AS expense_pct
FROM ledger_totals
