, dr AS (
  SELECT customer_id,
    CAST(try_strptime(regexp_extract(feed_file, '_(\d{8})(_\d{3})?\.csv$', 1), '%Y%m%d') AS DATE) AS drop_date,
    min(customer_name) AS customer_name
  FROM customers GROUP BY ALL
),
st AS (
  SELECT *, row_number() OVER w = 1 OR customer_name IS DISTINCT FROM lag(customer_name) OVER w AS starts
  FROM dr WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date ASC NULLS FIRST)
),
v AS (
  SELECT customer_id, drop_date AS valid_from, customer_name,
    lead(drop_date) OVER (PARTITION BY customer_id ORDER BY drop_date ASC NULLS FIRST) AS valid_to
  FROM st WHERE starts
)
SELECT *, valid_to IS NULL AS is_current FROM v
