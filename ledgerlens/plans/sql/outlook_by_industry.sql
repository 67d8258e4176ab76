-- uses: forecast_summary, forecast_outlook
-- Businesses and summed avg_net by registered industry and outlook.
SELECT b.industry, o.outlook, count(*) AS businesses, sum(s.avg_net) AS avg_net_sum
FROM forecast_outlook o JOIN forecast_summary s USING (business_id) LEFT JOIN businesses b USING (business_id)
GROUP BY 1, 2
