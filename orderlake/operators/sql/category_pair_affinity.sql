, b AS (
  SELECT DISTINCT order_id, product_category AS c FROM fact WHERE product_category IS NOT NULL
),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT c, count(*) AS k FROM b GROUP BY c),
p AS (
  SELECT x.c AS category_a, y.c AS category_b, count(*) AS pair_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.c < y.c GROUP BY ALL
)
SELECT category_a, category_b, pair_orders, pair_orders / n.n AS support,
  pair_orders / sa.k AS confidence_a_b,
  (pair_orders / n.n) / ((sa.k / n.n) * (sb.k / n.n)) AS lift
FROM p, n, s sa, s sb WHERE sa.c = p.category_a AND sb.c = p.category_b
