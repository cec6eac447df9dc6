SELECT order_id, count(DISTINCT order_net_amount_replicated) AS distinct_totals,
  min(order_net_amount_replicated) AS min_total, max(order_net_amount_replicated) AS max_total
FROM fact WHERE line_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT order_net_amount_replicated) >= 2
