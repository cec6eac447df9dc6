SELECT customer_id, count(DISTINCT product_category) AS categories
FROM fact, ref
WHERE canal = 'tradicional' AND order_date > ref.window_start AND order_date <= ref.ref_date
GROUP BY customer_id
