-- uses: clean_ledger
-- Clean category of every clean ledger line and whether it is revenue or expense.
SELECT entry_id, category, category = 'revenue' AS is_revenue, category = 'expense' AS is_expense
FROM clean_ledger
