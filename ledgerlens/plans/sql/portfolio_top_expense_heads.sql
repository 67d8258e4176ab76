-- uses: expense_head_totals
-- The ten largest heads per registered industry.
SELECT * FROM (
  SELECT industry, head, total, businesses,
         row_number() OVER (PARTITION BY industry ORDER BY total DESC, head COLLATE "binary" ASC) AS rank
  FROM (
    SELECT b.industry, h.head, sum(h.total) AS total, count(*) AS businesses
    FROM expense_head_totals h LEFT JOIN businesses b USING (business_id)
    GROUP BY 1, 2
  ) AS g
) AS r WHERE rank <= 10
