SELECT product_id, count(*) AS line_count, sum(line_net_amount) AS net_sales
FROM fact f
WHERE line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_p p WHERE p.product_id = f.product_id)
GROUP BY product_id
