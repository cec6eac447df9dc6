SELECT 'fact_order_line' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_customer', count(*) FROM dim_c
UNION ALL SELECT 'dim_product', count(*) FROM dim_p
UNION ALL SELECT 'dim_date', coalesce(date_diff('day', min(order_date), max(order_date)) + 1, 0) FROM fact
