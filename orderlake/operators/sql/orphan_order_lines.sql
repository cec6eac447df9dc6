SELECT d.order_id, d.line_id, d.product_id, d.order_net_amount_replicated, d.feed_file,
  CASE WHEN EXISTS (SELECT 1 FROM orders_header r WHERE r.order_id = d.order_id)
    THEN 'invalid_header' ELSE 'no_header' END AS reason
FROM dedup_d d
WHERE NOT EXISTS (SELECT 1 FROM dedup_h h WHERE h.order_id = d.order_id)
