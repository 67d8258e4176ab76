-- uses: clean_ledger
-- Revenue, expense and net of every business over its whole clean ledger.
SELECT business_id,
       coalesce(sum(amount) FILTER (WHERE category = 'revenue'), 0) AS revenue,
       coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS expense,
       coalesce(sum(amount) FILTER (WHERE category = 'revenue'), 0)
         - coalesce(sum(amount) FILTER (WHERE category = 'expense'), 0) AS net
FROM clean_ledger GROUP BY business_id
