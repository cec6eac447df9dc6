-- Survivors chosen anew at every month close.
, dropped AS (
  SELECT *, date_trunc('month', try_strptime(regexp_extract(feed_file, '_(\d{8})(_\d{3})?\.csv$', 1), '%Y%m%d'))::DATE AS drop_month
  FROM cast_h
),
closes AS (SELECT DISTINCT drop_month AS close_month FROM dropped WHERE drop_month IS NOT NULL),
known AS (
  SELECT close_month, d.*, row_number() OVER (PARTITION BY close_month, order_id ORDER BY feed_file DESC,
    customer_id ASC NULLS LAST, raw_order_date ASC NULLS LAST, canal ASC NULLS LAST,
    raw_flag ASC NULLS LAST, raw_net ASC NULLS LAST, raw_gross ASC NULLS LAST) AS place
  FROM closes JOIN dropped d ON drop_month <= close_month
  WHERE order_net_amount > 0
)
SELECT date_trunc('month', order_date)::DATE AS order_month, close_month, count(*) AS orders, sum(order_net_amount) AS net_sales
FROM known WHERE place = 1 AND order_date IS NOT NULL GROUP BY ALL
