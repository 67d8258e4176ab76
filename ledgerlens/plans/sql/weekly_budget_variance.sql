-- uses: upload_checks, clean_ledger
-- Weekly spending per head against a twelfth of the twelve weeks before.
WITH heads AS (
  SELECT c.business_id, CASE WHEN list_contains(u.names, 'Description') THEN c.description ELSE 'expense' END AS head,
         date_trunc('week', c.txn_date)::DATE AS week, c.amount
  FROM clean_ledger AS c JOIN (SELECT DISTINCT upload_id, names FROM upload_checks) AS u USING (upload_id)
  WHERE c.category = 'expense' AND c.txn_date IS NOT NULL
),
weeks AS (SELECT business_id, head, week, sum(amount) AS spent FROM heads WHERE head IS NOT NULL GROUP BY ALL),
starts AS (SELECT business_id, min(week) AS first_week FROM weeks GROUP BY 1)
SELECT business_id, head, week, spent, budget, spent - budget AS variance
FROM (
  SELECT w.business_id, w.head, w.week, w.spent,
         CASE WHEN w.week >= s.first_week + 84 THEN
           (sign(total) * ((abs(total) * 100 + 6)::HUGEINT // 12) / 100)::DECIMAL(28,2) END AS budget
  FROM (SELECT *, coalesce((SELECT sum(o.spent) FROM weeks AS o WHERE o.business_id = x.business_id AND o.head = x.head
                            AND o.week < x.week AND o.week >= x.week - 84), 0) AS total FROM weeks AS x) AS w
  JOIN starts AS s USING (business_id)
) AS b
