SELECT 'orders_header' AS table_name, count(*) AS row_count, count(DISTINCT feed_file) AS file_count FROM orders_header
UNION ALL SELECT 'orders_detail', count(*), count(DISTINCT feed_file) FROM orders_detail
UNION ALL SELECT 'customers', count(*), count(DISTINCT feed_file) FROM customers
UNION ALL SELECT 'products', count(*), count(DISTINCT feed_file) FROM products
