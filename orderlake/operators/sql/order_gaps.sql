SELECT order_id, customer_id, order_date, prev_order_date,
  CAST(date_diff('day', prev_order_date, order_date) AS INTEGER) AS diff_dias
FROM (
  SELECT order_id, customer_id, order_date,
    lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST,
      order_id ASC NULLS FIRST) AS prev_order_date
  FROM grain WHERE canal = 'tradicional'
)
