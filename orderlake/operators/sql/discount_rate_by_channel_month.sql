, a AS (
  SELECT canal, CAST(date_trunc('month', order_date) AS DATE) AS month,
    sum(qty_units * unit_price) AS list_value, sum(discount_amount) AS discount
  FROM fact
  WHERE line_id IS NOT NULL AND order_date IS NOT NULL AND qty_units IS NOT NULL
    AND unit_price IS NOT NULL AND discount_amount IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN list_value <> 0 THEN discount / list_value END AS discount_rate FROM a
