-- Every upload with its file type, trimmed header names and whether the ledger job accepts it.
SELECT *,
       coalesce(file_type IN ('csv', 'xlsx'), false) AS is_spreadsheet,
       coalesce(file_type IN ('csv', 'xlsx'), false)
         AND list_contains(names, 'Category') AND list_contains(names, 'Amount') AS accepted
FROM (
  SELECT u.*,
         CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '[^.]*$')) END AS file_type,
         CASE WHEN header_line IS NULL THEN []::VARCHAR[]
              ELSE list_transform(string_split(header_line, ','), lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS names
  FROM uploads u
) AS checked
