, ch AS (SELECT * FROM fact WHERE canal = 'tradicional'),
b AS (SELECT min(order_date) AS lo, max(order_date) AS r FROM fact),
snaps AS (
  SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS e
  FROM b, generate_series(CAST(date_trunc('month', b.lo) AS DATE),
    CAST(date_trunc('month', b.r) - INTERVAL 1 MONTH AS DATE), INTERVAL 1 MONTH) AS t(d)
  UNION SELECT r FROM b WHERE r IS NOT NULL
),
po AS (
  SELECT order_id, customer_id, order_date, flag_promo_pedido,
    max(order_net_amount_replicated) AS total
  FROM ch GROUP BY ALL
),
x AS (
  SELECT s.e, po.*,
    (po.order_date > CAST(s.e - INTERVAL 3 MONTH AS DATE) AND po.order_date <= s.e) AS inw
  FROM snaps s JOIN po ON po.order_date IS NULL OR po.order_date <= s.e
),
m AS (
  SELECT e, customer_id,
    coalesce(sum(CASE WHEN inw THEN total END), 0.0) AS sales,
    count(DISTINCT CASE WHEN inw THEN order_id END) AS freq,
    count(CASE WHEN inw AND flag_promo_pedido > 0 THEN 1 END) AS promo,
    max(order_date) AS last_date, min(order_date) AS first_date, count(order_date) AS dated
  FROM x GROUP BY e, customer_id
),
v AS (
  SELECT s.e, ch.customer_id, count(DISTINCT ch.product_category) AS variety
  FROM snaps s JOIN ch ON ch.order_date > CAST(s.e - INTERVAL 3 MONTH AS DATE) AND ch.order_date <= s.e
  GROUP BY ALL
)
, snap AS (
SELECT m.e AS snapshot_date, m.customer_id,
  sales AS ventas_total_3m, freq AS frecuencia_pedidos_3m,
  CASE WHEN freq > 0 THEN sales / freq ELSE 0.0 END AS ticket_promedio_3m,
  CASE WHEN freq > 0 THEN promo / freq ELSE 0.0 END AS porcentaje_pedidos_promo_3m,
  last_date AS last_order_date,
  CAST(date_diff('day', last_date, m.e) AS INTEGER) AS recencia_dias,
  CASE WHEN dated >= 2 THEN date_diff('day', first_date, last_date) / (dated - 1) ELSE 0.0 END
    AS dias_promedio_entre_pedidos,
  coalesce(v.variety, 0) AS variedad_categorias_3m
FROM m LEFT JOIN v ON m.e = v.e AND m.customer_id IS NOT DISTINCT FROM v.customer_id
), d AS (
  SELECT snapshot_date, customer_id, ventas_total_3m,
    lag(ventas_total_3m) OVER w AS prev_ventas_total_3m,
    frecuencia_pedidos_3m, lag(frecuencia_pedidos_3m) OVER w AS prev_frecuencia_pedidos_3m,
    recencia_dias
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT *, ventas_total_3m - prev_ventas_total_3m AS sales_change,
  frecuencia_pedidos_3m - prev_frecuencia_pedidos_3m AS orders_change,
  coalesce(prev_ventas_total_3m > 0 AND ventas_total_3m < 0.5 * prev_ventas_total_3m, false) AS sudden_drop
FROM d
