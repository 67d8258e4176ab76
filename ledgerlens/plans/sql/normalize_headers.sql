-- uses: upload_checks
-- Trimmed header names of spreadsheet uploads that have a header.
SELECT upload_id, names, len(names) AS n_names
FROM upload_checks
WHERE is_spreadsheet AND header_line IS NOT NULL
