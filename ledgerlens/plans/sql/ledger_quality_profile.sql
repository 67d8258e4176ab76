-- uses: clean_ledger, upload_checks
-- Lines, redelivered copies and unusable cells per accepted upload.
SELECT c.upload_id, any_value(c.business_id) AS business_id, count(*) AS lines,
       any_value(r.redelivered) AS redelivered,
       count(*) FILTER (WHERE NOT amount_valid) AS bad_amount,
       count(*) FILTER (WHERE txn_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE category NOT IN ('revenue', 'expense')) AS other_category,
       count(*) FILTER (WHERE description IS NULL) AS no_description
FROM clean_ledger c
JOIN (SELECT upload_id, count(*) - count(DISTINCT entry_id) AS redelivered
      FROM ledger_entries GROUP BY upload_id) r ON r.upload_id = c.upload_id
GROUP BY c.upload_id
