SELECT r.customer_id, r.d AS return_date, r.p AS last_order_before,
  CAST(r.d - r.p AS INTEGER) AS gap_days, r.quarter_start, q.quarter_orders, q.quarter_sales
FROM (
  SELECT o.customer_id, o.order_date AS d, max(e.order_date) AS p,
    CAST(date_trunc('quarter', o.order_date) AS DATE) AS quarter_start
  FROM (SELECT DISTINCT customer_id, order_date FROM grain WHERE canal = 'tradicional') o
  JOIN (SELECT DISTINCT customer_id, order_date FROM grain WHERE canal = 'tradicional') e
    ON e.customer_id = o.customer_id AND e.order_date < o.order_date
  GROUP BY ALL
) r
JOIN (
  SELECT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
    count(DISTINCT order_id) AS quarter_orders, coalesce(sum(order_total), 0.0) AS quarter_sales
  FROM grain WHERE canal = 'tradicional' AND order_date IS NOT NULL GROUP BY ALL
) q USING (customer_id, quarter_start)
WHERE r.p <= r.d - INTERVAL 3 MONTH
