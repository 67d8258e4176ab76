-- uses: clean_ledger
-- Lasting deficits: spells of a negative balance, after spells that end within a day are left out.
WITH balance AS (
  SELECT business_id, moment, sum(change) OVER (PARTITION BY business_id ORDER BY moment) AS net
  FROM (SELECT business_id, loaded_at AS moment, sum(CASE category WHEN 'revenue' THEN amount WHEN 'expense' THEN -amount ELSE 0 END) AS change
        FROM clean_ledger GROUP BY 1, 2) AS c
),
points AS (
  SELECT business_id, moment, net FROM balance
  UNION ALL SELECT DISTINCT business_id, TIMESTAMP '1900-01-01', 0 FROM balance
),
turns AS (
  SELECT * FROM (SELECT *, lag(net < 0) OVER (PARTITION BY business_id ORDER BY moment) AS was FROM points) AS p
  WHERE was IS NULL OR was <> (net < 0)
),
spells AS (
  SELECT business_id, moment AS started, net < 0 AS deficit, lead(moment) OVER (PARTITION BY business_id ORDER BY moment) AS ended FROM turns
),
counted AS (
  SELECT *, lag(deficit) OVER (PARTITION BY business_id ORDER BY started) AS before
  FROM spells WHERE ended IS NULL OR ended > started + INTERVAL 24 HOURS
)
SELECT business_id, started AS started_at,
       (SELECT min(n.started) FROM counted AS n WHERE n.business_id = c.business_id AND NOT n.deficit AND n.started > c.started) AS ended_at,
       (SELECT max_by(b.net, b.moment) FROM balance AS b WHERE b.business_id = c.business_id AND b.moment <= c.started + INTERVAL 24 HOURS) AS net
FROM counted AS c WHERE deficit AND NOT before
