SELECT *, feed_file AS source_file FROM orders_header
