, k AS (
  SELECT 'orders_header' AS table_name, order_id AS key_value,
    count(*) AS copies,
    count(DISTINCT (customer_id, order_date, canal, flag_promo_pedido, order_net_amount, order_gross_amount)) AS versions,
    count(DISTINCT feed_file) AS files
  FROM orders_header GROUP BY order_id
  UNION ALL
  SELECT 'orders_detail', order_id || '#' || line_id, count(*),
    count(DISTINCT (product_id, product_category, qty_units, unit_price, discount_amount, promo_flag,
      line_net_amount, order_net_amount_replicated)),
    count(DISTINCT feed_file)
  FROM orders_detail GROUP BY order_id, line_id
  UNION ALL
  SELECT 'customers', customer_id, count(*), count(DISTINCT (customer_name,)), count(DISTINCT feed_file)
  FROM customers GROUP BY customer_id
  UNION ALL
  SELECT 'products', product_id, count(*), count(DISTINCT (product_name,)), count(DISTINCT feed_file)
  FROM products GROUP BY product_id
)
SELECT * FROM k WHERE versions >= 2
