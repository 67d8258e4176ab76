-- uses: clean_ledger
-- Monthly revenue and expense of dated revenue/expense lines, businesses with two or more months.
SELECT business_id, month, revenue, expense FROM (
  SELECT business_id, date_trunc('month', txn_date)::DATE AS month,
         coalesce(sum(amount) FILTER (WHERE category = 'revenue'), 0) AS revenue,
         coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS expense
  FROM clean_ledger
  WHERE txn_date IS NOT NULL AND category IN ('revenue', 'expense')
  GROUP BY 1, 2
) AS m
QUALIFY count(*) OVER (PARTITION BY business_id) >= 2
