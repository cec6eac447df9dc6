SELECT 'orders_header' AS table_name,
  (SELECT count(*) FROM orders_header) AS raw_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_header)) AS distinct_rows,
  (SELECT count(*) FROM valid_h) AS valid_rows,
  (SELECT count(*) FROM dedup_h) AS unique_keys
UNION ALL
SELECT 'orders_detail', (SELECT count(*) FROM orders_detail),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_detail)),
  (SELECT count(*) FROM valid_d), (SELECT count(*) FROM dedup_d)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customers),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)),
  (SELECT count(*) FROM customers), (SELECT count(*) FROM dim_c)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
  (SELECT count(*) FROM products), (SELECT count(*) FROM dim_p)
