SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM fact
