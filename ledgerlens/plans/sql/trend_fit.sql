-- uses: trend_sums
-- Least-squares slope and intercept of revenue and expense against t.
SELECT business_id, n::INT AS n,
       ((2 * t_revenue - (n - 1) * s_revenue) * 6)::DOUBLE / (n * (n * n - 1))::DOUBLE AS revenue_slope,
       ((4 * n - 2) * s_revenue - 6 * t_revenue)::DOUBLE / (n * (n + 1))::DOUBLE AS revenue_intercept,
       ((2 * t_expense - (n - 1) * s_expense) * 6)::DOUBLE / (n * (n * n - 1))::DOUBLE AS expense_slope,
       ((4 * n - 2) * s_expense - 6 * t_expense)::DOUBLE / (n * (n + 1))::DOUBLE AS expense_intercept
FROM trend_sums
