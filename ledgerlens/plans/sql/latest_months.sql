-- uses: monthly_summary
-- The six latest observed months of each business.
SELECT business_id, month, revenue, expense, net FROM monthly_summary
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY month DESC) <= 6
