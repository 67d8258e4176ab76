-- uses: forecast_history
-- Month position 0, 1, 2, ... in each business's history.
SELECT business_id, month, (row_number() OVER (PARTITION BY business_id ORDER BY month) - 1)::INT AS t
FROM forecast_history
