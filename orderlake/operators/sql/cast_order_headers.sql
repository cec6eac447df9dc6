SELECT order_id, customer_id, order_date, canal, flag_promo_pedido, order_net_amount,
  order_gross_amount, feed_file, source_file
FROM cast_h
