, r2 AS (
  SELECT ref_date, window_start, CAST(ref_date - INTERVAL 12 MONTH AS DATE) AS ya_ref,
    CAST(CAST(ref_date - INTERVAL 12 MONTH AS DATE) - INTERVAL 3 MONTH AS DATE) AS ya_start
  FROM ref
),
l AS (
  SELECT product_category, line_net_amount,
    (order_date > window_start AND order_date <= ref_date) AS now_w,
    (order_date > ya_start AND order_date <= ya_ref) AS before_w
  FROM fact, r2 WHERE line_id IS NOT NULL AND product_category IS NOT NULL
)
SELECT product_category,
  coalesce(sum(CASE WHEN now_w THEN line_net_amount END), 0.0) AS net_sales,
  coalesce(sum(CASE WHEN before_w THEN line_net_amount END), 0.0) AS net_sales_year_ago,
  count(CASE WHEN now_w THEN 1 END) AS line_count,
  count(CASE WHEN before_w THEN 1 END) AS line_count_year_ago,
  CASE WHEN coalesce(sum(CASE WHEN before_w THEN line_net_amount END), 0.0) <> 0
    THEN coalesce(sum(CASE WHEN now_w THEN line_net_amount END), 0.0)
      / coalesce(sum(CASE WHEN before_w THEN line_net_amount END), 0.0) - 1.0 END AS growth
FROM l WHERE now_w OR before_w
GROUP BY product_category
