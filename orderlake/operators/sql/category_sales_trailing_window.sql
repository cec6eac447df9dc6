SELECT canal, product_category, count(*) AS line_count, sum(qty_units) AS units,
  sum(line_net_amount) AS net_sales, count(DISTINCT order_id) AS orders
FROM fact, ref
WHERE line_id IS NOT NULL AND order_date > ref.window_start AND order_date <= ref.ref_date
GROUP BY canal, product_category
