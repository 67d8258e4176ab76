-- uses: expense_heads
-- The eight largest heads of each business.
SELECT * FROM expense_heads WHERE rank <= 8
