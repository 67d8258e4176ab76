-- Every business with its industry's norms (exact industry match).
SELECT b.business_id, b.industry, n.expense_ratio AS norm_expense_ratio, n.profit_margin AS norm_profit_margin
FROM businesses b LEFT JOIN industry_norms n ON n.industry = b.industry
