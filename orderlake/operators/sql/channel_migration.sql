, q AS (
  SELECT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter,
    count(CASE WHEN canal = 'tradicional' THEN 1 END) AS orders_tradicional,
    count(CASE WHEN canal = 'moderno' THEN 1 END) AS orders_moderno,
    coalesce(sum(order_total), 0.0) AS sales
  FROM grain
  WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND canal IN ('tradicional', 'moderno')
  GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN orders_tradicional > orders_moderno THEN 'tradicional'
    WHEN orders_moderno > orders_tradicional THEN 'moderno' END AS main_channel
  FROM q
),
x AS (
  SELECT customer_id, quarter,
    lag(quarter) OVER w AS previous_quarter,
    lag(main_channel) OVER w AS from_channel,
    main_channel AS to_channel, orders_tradicional, orders_moderno, sales
  FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY quarter)
)
SELECT * FROM x WHERE from_channel IS NOT NULL AND to_channel IS NOT NULL AND from_channel <> to_channel
