, a AS (
  SELECT order_id, customer_id, order_date,
    CAST(try_strptime(regexp_extract(feed_file, '_(\d{8})(_\d{3})?\.csv$', 1), '%Y%m%d') AS DATE) AS arrival_date,
    feed_file
  FROM cast_h WHERE order_date IS NOT NULL
)
SELECT order_id, customer_id, order_date, arrival_date,
  CAST(date_diff('day', order_date, arrival_date) AS INTEGER) AS days_late, feed_file
FROM a WHERE date_diff('day', order_date, arrival_date) > 7
