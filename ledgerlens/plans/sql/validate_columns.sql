-- uses: upload_checks
-- Required and optional header names of each spreadsheet upload.
SELECT upload_id, accepted,
       list_filter(['Category', 'Amount'], lambda c: NOT list_contains(names, c)) AS missing_required,
       list_contains(names, 'Date') AS has_date,
       list_contains(names, 'Description') AS has_description
FROM upload_checks
WHERE is_spreadsheet
