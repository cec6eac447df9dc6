SELECT order_id, line_id, product_id, product_category, qty_units, unit_price, discount_amount,
  promo_flag, line_net_amount, order_net_amount_replicated, feed_file
FROM cast_d
