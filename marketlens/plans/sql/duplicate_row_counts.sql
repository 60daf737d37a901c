SELECT 'shop_orders' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicates FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicates FROM order_lines
UNION ALL SELECT 'order_payments' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicates FROM order_payments
UNION ALL SELECT 'buyers' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS duplicates FROM buyers
UNION ALL SELECT 'products' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicates FROM products
UNION ALL SELECT 'category_names' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS duplicates FROM category_names
UNION ALL SELECT 'sellers' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicates FROM sellers
UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicates FROM order_reviews
UNION ALL SELECT 'geolocation' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicates FROM geolocation
