-- uses: expense_heads
-- The largest head of each business.
SELECT business_id, head, total FROM expense_heads WHERE rank = 1
