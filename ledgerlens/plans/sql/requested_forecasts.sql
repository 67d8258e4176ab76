-- uses: report_request_resolution, trend_sums
-- Each valid request's forecast at its own horizon.
SELECT request_id, business_id, step, month, forecast_revenue, forecast_expense, forecast_revenue - forecast_expense AS forecast_net
FROM (
  SELECT r.request_id, r.business_id, step::INT AS step, (last_month + step * INTERVAL 1 MONTH)::DATE AS month,
         greatest(((n * n - 1) * s_revenue + (2 * t_revenue - (n - 1) * s_revenue) * (3 * (n - 1 + 2 * step)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS forecast_revenue,
         greatest(((n * n - 1) * s_expense + (2 * t_expense - (n - 1) * s_expense) * (3 * (n - 1 + 2 * step)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS forecast_expense
  FROM report_request_resolution r JOIN trend_sums s USING (business_id), range(1, 7) AS g(step)
  WHERE r.horizon_valid AND step <= r.horizon
) AS f
