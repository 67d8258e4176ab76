-- uses: ledger_totals
-- Burn rate (total expense) and rough runway.
SELECT business_id, expense AS burn_rate,
       CASE WHEN net > 0 AND expense > 0 THEN net::DOUBLE / expense::DOUBLE ELSE 0.0 END AS runway_months
FROM ledger_totals
