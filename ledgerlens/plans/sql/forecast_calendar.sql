-- uses: trend_sums
-- The three month starts after each business's last history month.
SELECT business_id, step::INT AS step, (last_month + step * INTERVAL 1 MONTH)::DATE AS month
FROM trend_sums, range(1, 4) AS r(step)
