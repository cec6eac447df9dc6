SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
  count(DISTINCT order_id) AS orders,
  coalesce(sum(order_total), 0.0) AS sales,
  count(CASE WHEN flag_promo_pedido > 0 THEN 1 END) AS promo_orders
FROM grain WHERE order_date IS NOT NULL
GROUP BY ALL
