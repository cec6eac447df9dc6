-- Silver tables of the raw feeds, in DuckDB SQL, as CTEs for the reference
-- statements of the queries. Views orders_header, orders_detail, customers
-- and products hold the raw feeds.
WITH
land_h AS (SELECT *, feed_file AS source_file FROM orders_header),
land_d AS (SELECT *, feed_file AS source_file FROM orders_detail),
land_c AS (SELECT *, feed_file AS source_file FROM customers),
land_p AS (SELECT *, feed_file AS source_file FROM products),
cast_h AS (
  SELECT order_id, customer_id,
    {date:order_date} AS order_date,
    canal,
    {int:flag_promo_pedido} AS flag_promo_pedido,
    {double:order_net_amount} AS order_net_amount,
    {double:order_gross_amount} AS order_gross_amount,
    feed_file, source_file,
    order_date AS raw_order_date, flag_promo_pedido AS raw_flag,
    order_net_amount AS raw_net, order_gross_amount AS raw_gross
  FROM land_h
),
cast_d AS (
  SELECT order_id, line_id, product_id, product_category,
    {double:qty_units} AS qty_units,
    {double:unit_price} AS unit_price,
    {double:discount_amount} AS discount_amount,
    {int:promo_flag} AS promo_flag,
    {double:line_net_amount} AS line_net_amount,
    {double:order_net_amount_replicated} AS order_net_amount_replicated,
    feed_file,
    qty_units AS raw_qty, unit_price AS raw_price, discount_amount AS raw_disc,
    promo_flag AS raw_promo, line_net_amount AS raw_line, order_net_amount_replicated AS raw_repl,
    source_file
  FROM land_d
),
valid_h AS (SELECT * FROM cast_h WHERE order_net_amount > 0),
valid_d AS (SELECT * FROM cast_d WHERE qty_units > 0),
dedup_h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY feed_file DESC,
      customer_id ASC NULLS LAST, raw_order_date ASC NULLS LAST, canal ASC NULLS LAST,
      raw_flag ASC NULLS LAST, raw_net ASC NULLS LAST, raw_gross ASC NULLS LAST) AS rn
    FROM valid_h) WHERE rn = 1
),
dedup_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_id ORDER BY feed_file DESC,
      product_id ASC NULLS LAST, product_category ASC NULLS LAST, raw_qty ASC NULLS LAST,
      raw_price ASC NULLS LAST, raw_disc ASC NULLS LAST, raw_promo ASC NULLS LAST,
      raw_line ASC NULLS LAST, raw_repl ASC NULLS LAST) AS rn
    FROM valid_d) WHERE rn = 1
),
dim_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_file DESC,
      customer_name ASC NULLS LAST) AS rn FROM land_c) WHERE rn = 1
),
dim_p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY feed_file DESC,
      product_name ASC NULLS LAST) AS rn FROM land_p) WHERE rn = 1
),
fact AS (
  SELECT h.order_id, h.customer_id, h.order_date, h.canal, h.flag_promo_pedido,
    h.order_net_amount, h.order_gross_amount, h.feed_file, h.source_file,
    d.line_id, d.product_id, d.product_category, d.qty_units, d.unit_price,
    d.discount_amount, d.promo_flag, d.line_net_amount, d.order_net_amount_replicated,
    d.feed_file AS line_feed_file
  FROM dedup_h h LEFT JOIN dedup_d d ON h.order_id = d.order_id
),
grain AS (
  SELECT order_id, customer_id, order_date, canal, flag_promo_pedido,
    max(order_net_amount_replicated) AS order_total, count(line_id) AS line_count
  FROM fact GROUP BY ALL
),
ref AS (
  SELECT max(order_date) AS ref_date,
    CAST(max(order_date) - INTERVAL 3 MONTH AS DATE) AS window_start
  FROM fact
)
