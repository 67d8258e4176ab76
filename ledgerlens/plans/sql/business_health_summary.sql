-- uses: business_scorecard, industry_comparison, forecast_outlook, biggest_expense_head, product_recommendations
-- One row per scored business: registration, grades, comparison statuses, outlook, biggest head and first product.
SELECT s.business_id, b.company_name, b.industry, s.revenue, s.expense, s.net, s.risk_level, s.credit_level,
       c.expense_status, c.margin_status, o.outlook, h.head AS biggest_head, p.product
FROM business_scorecard s
LEFT JOIN businesses b USING (business_id)
LEFT JOIN (SELECT business_id,
                  max(status) FILTER (WHERE metric = 'Expense Ratio') AS expense_status,
                  max(status) FILTER (WHERE metric = 'Profit Margin') AS margin_status
           FROM industry_comparison GROUP BY business_id) c USING (business_id)
LEFT JOIN forecast_outlook o USING (business_id)
LEFT JOIN biggest_expense_head h USING (business_id)
LEFT JOIN (SELECT business_id, product FROM product_recommendations WHERE position = 1) p USING (business_id)
