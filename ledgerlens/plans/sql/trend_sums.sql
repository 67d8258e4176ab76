-- uses: forecast_history, month_index
-- n, last month and the exact sums S = sum(y) and T = sum(t * y) of each side.
SELECT business_id, count(*) AS n, max(month) AS last_month,
       sum(revenue) AS s_revenue, sum(t * revenue) AS t_revenue,
       sum(expense) AS s_expense, sum(t * expense) AS t_expense
FROM forecast_history JOIN month_index USING (business_id, month)
GROUP BY business_id
