-- uses: insight_flags
-- Reasons for each business's risk grade.
WITH r AS (
  SELECT business_id, list_filter([CASE WHEN loss THEN 'net_loss' END, CASE WHEN high_cost THEN 'high_cost' END,
                                   CASE WHEN healthy THEN 'healthy' END], lambda x: x IS NOT NULL) AS found
  FROM insight_flags
), c AS (
  SELECT business_id, CASE WHEN len(found) = 0 THEN ['generic'] ELSE found END AS codes FROM r
)
SELECT business_id, (generate_subscripts(codes, 1))::INT AS position, unnest(codes) AS code FROM c
