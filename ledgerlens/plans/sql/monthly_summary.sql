-- uses: clean_ledger
-- Revenue, expense and net per business and observed month.
SELECT business_id, month, strftime(month, '%b %Y') AS month_label, revenue, expense, revenue - expense AS net
FROM (
  SELECT business_id, date_trunc('month', txn_date)::DATE AS month,
         coalesce(sum(amount) FILTER (WHERE category = 'revenue'), 0) AS revenue,
         coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS expense
  FROM clean_ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2
) AS m
