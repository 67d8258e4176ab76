-- uses: clean_ledger
-- Revenue and expense lines of the clean ledger.
SELECT entry_id, business_id, txn_date, category, amount, description
FROM clean_ledger WHERE category IN ('revenue', 'expense')
