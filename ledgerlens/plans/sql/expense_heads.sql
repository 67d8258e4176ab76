-- uses: expense_head_totals
-- Expense heads ranked by total, ties by head in code-point order.
SELECT business_id, head, total,
       row_number() OVER (PARTITION BY business_id ORDER BY total DESC, head COLLATE "binary" ASC) AS rank
FROM expense_head_totals
