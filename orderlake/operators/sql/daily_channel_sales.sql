, cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fact) b,
    generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
  WHERE b.lo IS NOT NULL
),
grid AS (SELECT date, canal FROM cal, (VALUES ('tradicional'), ('moderno')) AS c(canal)),
daily AS (
  SELECT order_date AS date, canal, count(DISTINCT order_id) AS orders, sum(order_total) AS sales
  FROM grain WHERE canal IN ('tradicional', 'moderno') AND order_date IS NOT NULL
  GROUP BY ALL
)
SELECT g.date, g.canal, coalesce(d.orders, 0) AS orders, coalesce(d.sales, 0.0) AS sales
FROM grid g LEFT JOIN daily d ON g.date = d.date AND g.canal = d.canal
