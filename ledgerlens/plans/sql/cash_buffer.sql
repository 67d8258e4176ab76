-- uses: clean_ledger
-- Balance, tightest day and days of recent expenses covered, per business.
WITH days AS (
  SELECT business_id, txn_date, sum(CASE category WHEN 'revenue' THEN amount ELSE -amount END) AS change,
         coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS expense
  FROM clean_ledger WHERE txn_date IS NOT NULL AND category IN ('revenue', 'expense') GROUP BY 1, 2
),
running AS (SELECT *, sum(change) OVER (PARTITION BY business_id ORDER BY txn_date) AS balance FROM days),
spans AS (SELECT business_id, max(txn_date) AS last_date, least(90, max(txn_date) - min(txn_date) + 1) AS d FROM days GROUP BY 1),
told AS (
  SELECT business_id, last_date, max_by(balance, txn_date) AS balance, min(balance) AS lowest_balance,
         sum(expense) FILTER (WHERE txn_date > last_date - d::INTEGER)::DOUBLE / any_value(d) AS daily_expense
  FROM running JOIN spans USING (business_id) GROUP BY 1, 2
)
SELECT business_id, last_date, balance, lowest_balance,
       (SELECT min(txn_date) FROM running AS r WHERE r.business_id = t.business_id AND r.balance = t.lowest_balance) AS lowest_date,
       daily_expense, buffer_days,
       CASE WHEN buffer_days < 30 THEN 'short' WHEN buffer_days <= 60 THEN 'adequate' ELSE 'ample' END AS status
FROM (SELECT *, CASE WHEN balance <= 0 THEN 0 WHEN daily_expense > 0 THEN balance::DOUBLE / daily_expense END AS buffer_days FROM told) AS t
