-- uses: ledger_totals
-- Surplus or deficit and its size.
SELECT business_id, CASE WHEN net >= 0 THEN 'surplus' ELSE 'deficit' END AS position, abs(net) AS amount
FROM ledger_totals
