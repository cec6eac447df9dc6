SELECT customer_id, count(DISTINCT order_id) AS order_count,
  coalesce(sum(order_total), 0.0) AS total_sales,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT canal) AS channel_count
FROM grain GROUP BY customer_id
