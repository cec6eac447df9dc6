SELECT customer_id, count(DISTINCT order_id) AS order_count,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM grain g
WHERE NOT EXISTS (SELECT 1 FROM dim_c c WHERE c.customer_id = g.customer_id)
GROUP BY customer_id
