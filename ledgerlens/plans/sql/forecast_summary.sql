-- uses: forecast_next_months
-- Average and total forecast net and average forecast revenue.
SELECT business_id, avg(forecast_net) AS avg_net, sum(forecast_net) AS total_net, avg(forecast_revenue) AS avg_revenue
FROM forecast_next_months GROUP BY business_id
