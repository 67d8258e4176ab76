-- uses: expense_heads, ledger_totals
-- Each head's share of its business's expense.
SELECT h.business_id, h.head, h.total,
       CASE WHEN t.expense <> 0 THEN h.total::DOUBLE / t.expense::DOUBLE END AS share
FROM expense_heads h LEFT JOIN ledger_totals t USING (business_id)
