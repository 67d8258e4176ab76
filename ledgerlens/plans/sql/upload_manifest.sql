-- uses: upload_checks
-- Every upload with its detected type, ledger status, reason and missing required names.
SELECT upload_id, business_id, file_type,
       CASE WHEN accepted THEN 'ledger' WHEN is_spreadsheet THEN 'rejected'
            WHEN file_type = 'pdf' THEN 'document' ELSE 'unsupported' END AS status,
       CASE WHEN accepted OR file_type = 'pdf' THEN NULL
            WHEN is_spreadsheet THEN CASE WHEN header_line IS NULL OR trim(header_line) = '' THEN 'no_header'
                                          ELSE 'missing_columns' END
            ELSE 'file_type' END AS reason,
       CASE WHEN is_spreadsheet THEN list_filter(['Category', 'Amount'], lambda c: NOT list_contains(names, c)) END AS missing
FROM upload_checks
