SELECT customer_id,
  CASE WHEN count(order_date) >= 2
    THEN date_diff('day', min(order_date), max(order_date)) / (count(order_date) - 1) END AS mean_gap
FROM grain WHERE canal = 'tradicional'
GROUP BY customer_id
