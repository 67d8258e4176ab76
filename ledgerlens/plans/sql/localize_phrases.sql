-- Every language and phrase key of the phrase table with English, then key, fallback.
WITH p AS (SELECT DISTINCT language, phrase_key, text FROM phrases),
pairs AS (SELECT l.language, k.phrase_key FROM (SELECT DISTINCT language FROM p) l, (SELECT DISTINCT phrase_key FROM p) k)
SELECT pairs.language, pairs.phrase_key,
       CASE WHEN lo.text IS NOT NULL AND lo.text <> '' THEN lo.text
            WHEN en.phrase_key IS NOT NULL THEN en.text ELSE pairs.phrase_key END AS text,
       CASE WHEN lo.text IS NOT NULL AND lo.text <> '' THEN 'local'
            WHEN en.phrase_key IS NOT NULL THEN 'english' ELSE 'key' END AS source
FROM pairs
LEFT JOIN p lo ON lo.language = pairs.language AND lo.phrase_key = pairs.phrase_key
LEFT JOIN p en ON en.language = 'English' AND en.phrase_key = pairs.phrase_key
