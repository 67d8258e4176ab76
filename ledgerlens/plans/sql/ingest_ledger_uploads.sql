-- uses: clean_ledger
-- The clean ledger table as written by the ingest job.
SELECT entry_id, upload_id, business_id, line_no, txn_date, category, amount, amount_valid, description
FROM clean_ledger
