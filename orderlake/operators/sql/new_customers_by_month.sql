, f AS (
  SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
  FROM grain WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
),
m AS (
  SELECT CAST(d AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM f) b,
    generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(d)
  WHERE b.lo IS NOT NULL
),
n AS (SELECT m.month, count(f.customer_id) AS new_customers FROM m LEFT JOIN f USING (month) GROUP BY m.month)
SELECT month, new_customers, CAST(sum(new_customers) OVER (ORDER BY month) AS BIGINT) AS cumulative_customers
FROM n
