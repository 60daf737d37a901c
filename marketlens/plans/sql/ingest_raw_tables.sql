SELECT 'shop_orders' AS table_name, count(*) AS rows_read FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, count(*) AS rows_read FROM order_lines
UNION ALL SELECT 'order_payments' AS table_name, count(*) AS rows_read FROM order_payments
UNION ALL SELECT 'buyers' AS table_name, count(*) AS rows_read FROM buyers
UNION ALL SELECT 'products' AS table_name, count(*) AS rows_read FROM products
UNION ALL SELECT 'category_names' AS table_name, count(*) AS rows_read FROM category_names
UNION ALL SELECT 'sellers' AS table_name, count(*) AS rows_read FROM sellers
UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS rows_read FROM order_reviews
UNION ALL SELECT 'geolocation' AS table_name, count(*) AS rows_read FROM geolocation
