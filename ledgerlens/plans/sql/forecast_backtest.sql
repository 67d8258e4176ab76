-- uses: forecast_history, month_index
-- Latest history month predicted from the months before it.
WITH h AS (
  SELECT f.*, i.t, count(*) OVER (PARTITION BY f.business_id) AS nn
  FROM forecast_history f JOIN month_index i USING (business_id, month)
), fit AS (
  SELECT business_id, count(*) AS n, sum(revenue) AS s_revenue, sum(t * revenue) AS t_revenue,
         sum(expense) AS s_expense, sum(t * expense) AS t_expense
  FROM h WHERE nn >= 3 AND t < nn - 1 GROUP BY business_id
), pred AS (
  SELECT business_id,
         greatest(((n * n - 1) * s_revenue + (2 * t_revenue - (n - 1) * s_revenue) * (3 * (n + 1)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS predicted_revenue,
         greatest(((n * n - 1) * s_expense + (2 * t_expense - (n - 1) * s_expense) * (3 * (n + 1)))::DOUBLE
                  / (n * (n * n - 1))::DOUBLE, 0.0) AS predicted_expense
  FROM fit
)
SELECT h.business_id, h.month, h.revenue AS actual_revenue, p.predicted_revenue,
       h.expense AS actual_expense, p.predicted_expense,
       abs(h.revenue::DOUBLE - p.predicted_revenue) AS abs_error_revenue,
       abs(h.expense::DOUBLE - p.predicted_expense) AS abs_error_expense
FROM h JOIN pred p USING (business_id)
WHERE h.nn >= 3 AND h.t = h.nn - 1
