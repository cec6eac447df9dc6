, cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM grain WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
),
co AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id),
x AS (
  SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, cm.month) AS INTEGER) AS month_offset,
    cm.customer_id
  FROM cm JOIN co USING (customer_id)
),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT x.cohort_month, month_offset, count(DISTINCT customer_id) AS active_customers, sz.cohort_size,
  count(DISTINCT customer_id) / sz.cohort_size AS retention
FROM x JOIN sz USING (cohort_month)
GROUP BY x.cohort_month, month_offset, sz.cohort_size
