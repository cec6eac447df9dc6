, c AS (
  SELECT customer_id,
    count(CASE WHEN canal = 'tradicional' THEN 1 END) AS orders_tradicional,
    count(CASE WHEN canal = 'moderno' THEN 1 END) AS orders_moderno,
    count(CASE WHEN canal IS NOT NULL AND canal NOT IN ('tradicional', 'moderno') THEN 1 END) AS orders_other,
    count(CASE WHEN canal IS NULL THEN 1 END) AS orders_unknown
  FROM grain WHERE order_id IS NOT NULL GROUP BY customer_id
)
SELECT *, orders_tradicional / (orders_tradicional + orders_moderno + orders_other + orders_unknown)
  AS share_tradicional
FROM c
