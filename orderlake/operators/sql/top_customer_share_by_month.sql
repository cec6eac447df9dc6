, pc AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id,
    count(order_id) AS orders, coalesce(sum(order_total), 0.0) AS sales
  FROM grain WHERE order_date IS NOT NULL GROUP BY ALL
),
tot AS (SELECT month, sum(sales) AS month_sales, count(*) AS active_customers FROM pc GROUP BY month),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY sales DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM pc
)
SELECT r.month, rank, customer_id, orders, sales,
  CASE WHEN month_sales <> 0 THEN sales / month_sales END AS sales_share, active_customers
FROM r JOIN tot USING (month) WHERE rank <= 10
