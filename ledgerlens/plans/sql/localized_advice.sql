-- uses: report_request_resolution, action_recommendations
-- Each request's actions worded in its language with English fallback.
WITH p AS (SELECT DISTINCT language, phrase_key, text FROM phrases)
SELECT r.request_id, a.position, a.code,
       CASE WHEN lo.text IS NOT NULL AND lo.text <> '' THEN lo.text
            WHEN en.phrase_key IS NOT NULL THEN en.text ELSE a.code END AS text
FROM report_request_resolution r JOIN action_recommendations a USING (business_id)
LEFT JOIN p lo ON lo.language = r.language AND lo.phrase_key = a.code
LEFT JOIN p en ON en.language = 'English' AND en.phrase_key = a.code
