-- uses: insight_flags, business_scorecard
-- The ordered matching action codes of each business, at most five.
SELECT business_id, list_filter([
         CASE WHEN f.high_cost THEN 'cut_costs' END,
         CASE WHEN f.moderate_cost THEN 'track_budgets' END,
         CASE WHEN f.loss THEN 'restore_profit' END,
         CASE WHEN f.profit_margin < 0.10 AND NOT f.loss THEN 'improve_margin' END,
         CASE WHEN s.revenue > 0 AND s.expense > 0 THEN 'working_capital' END,
         'cash_buffer'], lambda x: x IS NOT NULL)[1:5] AS codes
FROM insight_flags f JOIN business_scorecard s USING (business_id)
