-- uses: ledger_totals, biggest_expense_head, clean_ledger
-- Cost band, biggest head and budgeting tip per business with expense lines.
WITH base AS (
  SELECT t.*, CASE WHEN revenue > 0 THEN expense::DOUBLE / revenue::DOUBLE * 100 ELSE 0.0 END AS pct
  FROM ledger_totals t
  WHERE business_id IN (SELECT business_id FROM clean_ledger WHERE category = 'expense')
)
SELECT business_id, 1 AS position,
       CASE WHEN pct >= 85 THEN 'high' WHEN pct >= 70 THEN 'moderate' ELSE 'controlled' END AS code,
       NULL::VARCHAR AS head, NULL::DECIMAL(38,2) AS amount
FROM base
UNION ALL
SELECT b.business_id, 2, 'biggest_head', h.head, h.total
FROM base b JOIN biggest_expense_head h USING (business_id)
UNION ALL
SELECT business_id, 3, 'set_budgets', NULL, NULL FROM base
