SELECT order_id, customer_id, order_date, canal, flag_promo_pedido, order_net_amount, order_gross_amount,
  feed_file, {double:order_net_amount} AS typed_amount,
  CASE WHEN order_net_amount IS NULL THEN 'missing_amount'
    WHEN {double:order_net_amount} IS NULL THEN 'unparsable_amount'
    ELSE 'non_positive_amount' END AS reason
FROM orders_header WHERE NOT coalesce({double:order_net_amount} > 0, false)
