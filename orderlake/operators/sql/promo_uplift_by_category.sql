SELECT *, CASE WHEN other_sales_per_order <> 0
  THEN promo_sales_per_order / other_sales_per_order END AS uplift
FROM (
  SELECT month, product_category, promo_orders, other_orders,
    CASE WHEN promo_orders > 0 THEN promo_sales / promo_orders END AS promo_sales_per_order,
    CASE WHEN other_orders > 0 THEN other_sales / other_orders END AS other_sales_per_order
  FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category,
      count(DISTINCT CASE WHEN flag_promo_pedido > 0 THEN order_id END) AS promo_orders,
      count(DISTINCT CASE WHEN coalesce(flag_promo_pedido, 0) <= 0 THEN order_id END) AS other_orders,
      coalesce(sum(CASE WHEN flag_promo_pedido > 0 THEN line_net_amount END), 0.0) AS promo_sales,
      coalesce(sum(CASE WHEN coalesce(flag_promo_pedido, 0) <= 0 THEN line_net_amount END), 0.0) AS other_sales
    FROM fact WHERE line_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
  )
)
