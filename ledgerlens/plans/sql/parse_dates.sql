-- uses: clean_ledger
-- Parsed date of every clean ledger line.
SELECT entry_id, txn_date, txn_date IS NOT NULL AS date_valid FROM clean_ledger
