SELECT order_id, customer_id, order_date,
  CAST(row_number() OVER w AS INTEGER) AS order_seq,
  sum(coalesce(order_total, 0.0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales,
  row_number() OVER w = 1 AS is_first_order
FROM grain
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id ASC NULLS FIRST)
