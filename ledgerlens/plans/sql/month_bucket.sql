-- uses: clean_ledger
-- Month and its labels for each dated clean ledger line.
SELECT entry_id, date_trunc('month', txn_date)::DATE AS month,
       strftime(txn_date, '%b %Y') AS month_label, strftime(txn_date, '%Y-%m') AS month_key
FROM clean_ledger WHERE txn_date IS NOT NULL
