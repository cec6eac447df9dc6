SELECT customer_id, product_id, count(DISTINCT order_date) AS purchase_days,
  min(order_date) AS first_date, max(order_date) AS last_date,
  date_diff('day', min(order_date), max(order_date)) / (count(DISTINCT order_date) - 1) AS mean_days_between
FROM fact
WHERE line_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id, product_id
HAVING count(DISTINCT order_date) >= 2
