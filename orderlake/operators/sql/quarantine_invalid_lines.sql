SELECT order_id, line_id, product_id, product_category, qty_units, unit_price, discount_amount, promo_flag,
  line_net_amount, order_net_amount_replicated, feed_file, {double:qty_units} AS typed_qty,
  CASE WHEN qty_units IS NULL THEN 'missing_quantity'
    WHEN {double:qty_units} IS NULL THEN 'unparsable_quantity'
    ELSE 'non_positive_quantity' END AS reason
FROM orders_detail WHERE NOT coalesce({double:qty_units} > 0, false)
