, r AS (SELECT canal, count(*) AS raw_rows FROM orders_header GROUP BY canal),
v AS (SELECT canal, count(*) AS valid_orders FROM dedup_h GROUP BY canal)
SELECT r.canal, r.raw_rows, coalesce(v.valid_orders, 0) AS valid_orders,
  coalesce(r.canal = 'tradicional', false) AS used_by_features
FROM r LEFT JOIN v ON r.canal IS NOT DISTINCT FROM v.canal
