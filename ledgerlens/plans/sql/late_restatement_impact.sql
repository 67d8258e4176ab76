-- uses: clean_ledger
-- Business months whose revenue or expense changed by lines loaded after 2026-01-01.
SELECT * FROM (
  SELECT business_id, date_trunc('month', txn_date)::DATE AS month,
         coalesce(sum(amount) FILTER (WHERE category = 'revenue' AND loaded_at <= TIMESTAMP '2026-01-01 00:00:00'), 0) AS revenue_at_cutoff,
         coalesce(sum(amount) FILTER (WHERE category = 'expense' AND loaded_at <= TIMESTAMP '2026-01-01 00:00:00'), 0) AS expense_at_cutoff,
         coalesce(sum(amount) FILTER (WHERE category = 'revenue'), 0) AS revenue_final,
         coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS expense_final
  FROM clean_ledger WHERE txn_date IS NOT NULL
  GROUP BY 1, 2
) AS m
WHERE revenue_at_cutoff <> revenue_final OR expense_at_cutoff <> expense_final
