-- uses: monthly_summary
-- All businesses together per month.
SELECT month, count(*) AS businesses, sum(revenue) AS revenue, sum(expense) AS expense, sum(net) AS net
FROM monthly_summary GROUP BY month
