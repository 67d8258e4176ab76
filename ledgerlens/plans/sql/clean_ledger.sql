-- uses: upload_checks
-- The clean ledger: one typed row per distinct entry_id of an accepted upload (loaded_at kept).
SELECT entry_id, upload_id, business_id, line_no,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') AND d NOT LIKE '0000%'
                 THEN try_strptime(d, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') AND d NOT LIKE '%/0000'
                 THEN try_strptime(d, '%m/%d/%Y')::DATE END AS txn_date,
       CASE WHEN category_text IS NULL OR category_text IN ('', 'NA', 'N/A', 'null') THEN 'nan'
            ELSE lower(regexp_replace(category_text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END AS category,
       coalesce(amount, 0)::DECIMAL(18,2) AS amount,
       amount IS NOT NULL AS amount_valid,
       CASE WHEN description IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE description END AS description,
       loaded_at
FROM (
  SELECT *,
         CASE WHEN regexp_full_match(a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(a AS DECIMAL(18,2)) END AS amount
  FROM (
    SELECT e.*, regexp_replace(CASE WHEN amount_text IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE amount_text END, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS a, regexp_replace(CASE WHEN date_text IN ('', 'NA', 'N/A', 'null') THEN NULL ELSE date_text END, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS d
    FROM ledger_entries e
    WHERE e.upload_id IN (SELECT upload_id FROM upload_checks WHERE accepted)
    QUALIFY row_number() OVER (PARTITION BY e.entry_id ORDER BY e.loaded_at) = 1
  ) AS raw
) AS parsed
