, o AS (
  SELECT order_id, order_net_amount AS header_amount,
    max(order_net_amount_replicated) AS replicated_amount, sum(line_net_amount) AS lines_amount
  FROM fact WHERE line_id IS NOT NULL GROUP BY order_id, order_net_amount
)
SELECT *, coalesce(abs(header_amount - replicated_amount) < 0.005
  AND abs(header_amount - lines_amount) < 0.005, false) AS consistent
FROM o
