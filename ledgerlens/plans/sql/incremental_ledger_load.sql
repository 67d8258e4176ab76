-- uses: clean_ledger
-- The clean ledger table after incremental runs have covered every line.
SELECT entry_id, upload_id, business_id, line_no, txn_date, category, amount, amount_valid, description
FROM clean_ledger
