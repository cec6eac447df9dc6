, ch AS (SELECT * FROM fact WHERE canal = 'tradicional'),
po AS (
  SELECT order_id, customer_id, order_date, flag_promo_pedido,
    max(order_net_amount_replicated) AS total
  FROM ch GROUP BY ALL
),
w AS (
  SELECT po.*, (order_date > ref.window_start AND order_date <= ref.ref_date) AS inw
  FROM po, ref
),
m AS (
  SELECT customer_id,
    coalesce(sum(CASE WHEN inw THEN total END), 0.0) AS sales,
    count(DISTINCT CASE WHEN inw THEN order_id END) AS freq,
    count(CASE WHEN inw AND flag_promo_pedido > 0 THEN 1 END) AS promo,
    max(order_date) AS last_date, min(order_date) AS first_date, count(order_date) AS dated
  FROM w GROUP BY customer_id
),
v AS (
  SELECT customer_id, count(DISTINCT product_category) AS variety
  FROM ch, ref WHERE order_date > ref.window_start AND order_date <= ref.ref_date
  GROUP BY customer_id
),
feat AS (
SELECT m.customer_id,
  sales AS ventas_total_3m,
  freq AS frecuencia_pedidos_3m,
  CASE WHEN freq > 0 THEN sales / freq ELSE 0.0 END AS ticket_promedio_3m,
  CASE WHEN freq > 0 THEN promo / freq ELSE 0.0 END AS porcentaje_pedidos_promo_3m,
  last_date AS last_order_date,
  CAST(date_diff('day', last_date, (SELECT ref_date FROM ref)) AS INTEGER) AS recencia_dias,
  CASE WHEN dated >= 2 THEN date_diff('day', first_date, last_date) / (dated - 1) ELSE 0.0 END
    AS dias_promedio_entre_pedidos,
  coalesce(v.variety, 0) AS variedad_categorias_3m
FROM m LEFT JOIN v ON m.customer_id IS NOT DISTINCT FROM v.customer_id
)
