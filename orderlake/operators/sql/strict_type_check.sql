, pairs AS (
  SELECT 'orders_header' AS table_name, 'order_date' AS column_name, order_date AS raw_value, {date:order_date} IS NULL AS bad FROM orders_header
  UNION ALL SELECT 'orders_header', 'flag_promo_pedido', flag_promo_pedido, {int:flag_promo_pedido} IS NULL FROM orders_header
  UNION ALL SELECT 'orders_header', 'order_net_amount', order_net_amount, {double:order_net_amount} IS NULL FROM orders_header
  UNION ALL SELECT 'orders_header', 'order_gross_amount', order_gross_amount, {double:order_gross_amount} IS NULL FROM orders_header
  UNION ALL SELECT 'orders_detail', 'qty_units', qty_units, {double:qty_units} IS NULL FROM orders_detail
  UNION ALL SELECT 'orders_detail', 'unit_price', unit_price, {double:unit_price} IS NULL FROM orders_detail
  UNION ALL SELECT 'orders_detail', 'discount_amount', discount_amount, {double:discount_amount} IS NULL FROM orders_detail
  UNION ALL SELECT 'orders_detail', 'promo_flag', promo_flag, {int:promo_flag} IS NULL FROM orders_detail
  UNION ALL SELECT 'orders_detail', 'line_net_amount', line_net_amount, {double:line_net_amount} IS NULL FROM orders_detail
  UNION ALL SELECT 'orders_detail', 'order_net_amount_replicated', order_net_amount_replicated, {double:order_net_amount_replicated} IS NULL FROM orders_detail
)
SELECT table_name, column_name, raw_value, count(*) AS rows
FROM pairs WHERE raw_value IS NOT NULL AND bad
GROUP BY ALL
