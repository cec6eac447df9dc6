SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category,
  count(*) AS line_count,
  count(CASE WHEN promo_flag > 0 THEN 1 END) AS promo_lines,
  count(CASE WHEN promo_flag > 0 THEN 1 END) / count(*) AS promo_share,
  coalesce(sum(CASE WHEN promo_flag > 0 THEN line_net_amount END), 0.0) AS promo_net_sales
FROM fact WHERE line_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
