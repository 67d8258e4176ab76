-- uses: ledger_totals
-- Sign of net as a cash-flow status.
SELECT business_id, CASE WHEN net > 0 THEN 'positive' WHEN net < 0 THEN 'negative' ELSE 'break_even' END AS status
FROM ledger_totals
