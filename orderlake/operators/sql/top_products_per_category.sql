, pp AS (
  SELECT product_category, product_id, sum(line_net_amount) AS net_sales, sum(qty_units) AS units
  FROM fact WHERE line_id IS NOT NULL AND product_category IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category
    ORDER BY net_sales DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM pp
)
SELECT product_category, rank, product_id, net_sales, units FROM ranked WHERE rank <= 5
