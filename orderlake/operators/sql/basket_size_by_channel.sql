, o AS (
  SELECT order_id, canal, count(*) AS lines, sum(qty_units) AS units,
    count(DISTINCT product_category) AS categories
  FROM fact WHERE line_id IS NOT NULL GROUP BY order_id, canal
)
SELECT canal, count(*) AS orders, avg(lines) AS avg_lines, avg(units) AS avg_units,
  avg(categories) AS avg_categories
FROM o GROUP BY canal
