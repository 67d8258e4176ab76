-- uses: trend_sums
-- Three-month forecast from the fitted lines, each side floored at 0.
SELECT business_id, step, month, forecast_revenue, forecast_expense, forecast_revenue - forecast_expense AS forecast_net
FROM (
  SELECT business_id, step::INT AS step, (last_month + step * INTERVAL 1 MONTH)::DATE AS month,
         greatest(((n * n - 1) * s_revenue + (2 * t_revenue - (n - 1) * s_revenue) * (3 * (n - 1 + 2 * step)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS forecast_revenue,
         greatest(((n * n - 1) * s_expense + (2 * t_expense - (n - 1) * s_expense) * (3 * (n - 1 + 2 * step)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS forecast_expense
  FROM trend_sums, range(1, 4) AS r(step)
) AS f
