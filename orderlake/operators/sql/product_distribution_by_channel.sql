, w AS (
  SELECT canal, customer_id, product_id, line_id, line_net_amount FROM fact, ref
  WHERE customer_id IS NOT NULL AND order_date > ref.window_start AND order_date <= ref.ref_date
),
customer_sales AS (
  SELECT canal, customer_id, coalesce(sum(line_net_amount), 0.0) AS sales FROM w GROUP BY canal, customer_id
),
channel AS (SELECT canal, count(*) AS active_customers, sum(sales) AS sales FROM customer_sales GROUP BY canal),
bought AS (SELECT DISTINCT canal, customer_id, product_id FROM w WHERE line_id IS NOT NULL)
SELECT b.canal, b.product_id, count(*) AS buyers, c.active_customers,
  count(*) / c.active_customers AS numeric_distribution,
  CASE WHEN c.sales <> 0 THEN sum(s.sales) / c.sales END AS weighted_distribution
FROM bought b
JOIN customer_sales s ON b.canal IS NOT DISTINCT FROM s.canal AND b.customer_id = s.customer_id
JOIN channel c ON b.canal IS NOT DISTINCT FROM c.canal
GROUP BY b.canal, b.product_id, c.active_customers, c.sales
