SELECT h.order_id, h.customer_id, h.order_date, h.canal, h.order_net_amount,
  CASE WHEN EXISTS (SELECT 1 FROM orders_detail r WHERE r.order_id = h.order_id)
    THEN 'all_lines_invalid' ELSE 'no_lines' END AS reason
FROM dedup_h h
WHERE NOT EXISTS (SELECT 1 FROM dedup_d d WHERE d.order_id = h.order_id)
