SELECT *, feed_file AS source_file FROM products
