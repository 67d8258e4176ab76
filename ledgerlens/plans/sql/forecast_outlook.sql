-- uses: forecast_summary
-- deficit, low_margin or healthy.
SELECT business_id,
       CASE WHEN avg_net < 0 THEN 'deficit' WHEN avg_net < 0.1 * avg_revenue THEN 'low_margin' ELSE 'healthy' END AS outlook
FROM forecast_summary
