, l AS (
  SELECT canal, CAST(date_trunc('month', order_date) AS DATE) AS month, product_category, line_net_amount
  FROM fact WHERE line_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT canal, month, product_category, 0 AS grouping_level, sum(line_net_amount) AS net_sales, count(*) AS line_count
FROM l GROUP BY canal, month, product_category
UNION ALL
SELECT canal, month, NULL, 1, sum(line_net_amount), count(*) FROM l GROUP BY canal, month
UNION ALL
SELECT canal, NULL, NULL, 2, sum(line_net_amount), count(*) FROM l GROUP BY canal
UNION ALL
SELECT NULL, NULL, NULL, 3, sum(line_net_amount), count(*) FROM l
