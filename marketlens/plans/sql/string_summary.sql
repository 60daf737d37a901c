SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(order_id) AS count, count(DISTINCT order_id) AS "distinct", (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1), 0) AS freq FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(customer_id) AS count, count(DISTINCT customer_id) AS "distinct", (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1), 0) AS freq FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(order_status) AS count, count(DISTINCT order_status) AS "distinct", (SELECT order_status FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count(*) DESC, order_status LIMIT 1) AS top, coalesce((SELECT count(*) FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count(*) DESC, order_status LIMIT 1), 0) AS freq FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(order_id) AS count, count(DISTINCT order_id) AS "distinct", (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1), 0) AS freq FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(product_id) AS count, count(DISTINCT product_id) AS "distinct", (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1), 0) AS freq FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, count(seller_id) AS count, count(DISTINCT seller_id) AS "distinct", (SELECT seller_id FROM order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1), 0) AS freq FROM order_lines
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(order_id) AS count, count(DISTINCT order_id) AS "distinct", (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1), 0) AS freq FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(payment_type) AS count, count(DISTINCT payment_type) AS "distinct", (SELECT payment_type FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY count(*) DESC, payment_type LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY count(*) DESC, payment_type LIMIT 1), 0) AS freq FROM order_payments
UNION ALL SELECT 'buyers' AS table_name, 'customer_id' AS column_name, count(customer_id) AS count, count(DISTINCT customer_id) AS "distinct", (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1), 0) AS freq FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, count(customer_unique_id) AS count, count(DISTINCT customer_unique_id) AS "distinct", (SELECT customer_unique_id FROM buyers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM buyers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id ORDER BY count(*) DESC, customer_unique_id LIMIT 1), 0) AS freq FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(customer_zip_code_prefix) AS count, count(DISTINCT customer_zip_code_prefix) AS "distinct", (SELECT customer_zip_code_prefix FROM buyers WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix ORDER BY count(*) DESC, customer_zip_code_prefix LIMIT 1) AS top, coalesce((SELECT count(*) FROM buyers WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix ORDER BY count(*) DESC, customer_zip_code_prefix LIMIT 1), 0) AS freq FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_city' AS column_name, count(customer_city) AS count, count(DISTINCT customer_city) AS "distinct", (SELECT customer_city FROM buyers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city LIMIT 1) AS top, coalesce((SELECT count(*) FROM buyers WHERE customer_city IS NOT NULL GROUP BY customer_city ORDER BY count(*) DESC, customer_city LIMIT 1), 0) AS freq FROM buyers
UNION ALL SELECT 'buyers' AS table_name, 'customer_state' AS column_name, count(customer_state) AS count, count(DISTINCT customer_state) AS "distinct", (SELECT customer_state FROM buyers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1) AS top, coalesce((SELECT count(*) FROM buyers WHERE customer_state IS NOT NULL GROUP BY customer_state ORDER BY count(*) DESC, customer_state LIMIT 1), 0) AS freq FROM buyers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(product_id) AS count, count(DISTINCT product_id) AS "distinct", (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1), 0) AS freq FROM products
UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(product_category_name) AS count, count(DISTINCT product_category_name) AS "distinct", (SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1) AS top, coalesce((SELECT count(*) FROM products WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1), 0) AS freq FROM products
UNION ALL SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(product_category_name) AS count, count(DISTINCT product_category_name) AS "distinct", (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1) AS top, coalesce((SELECT count(*) FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name ORDER BY count(*) DESC, product_category_name LIMIT 1), 0) AS freq FROM category_names
UNION ALL SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(product_category_name_english) AS count, count(DISTINCT product_category_name_english) AS "distinct", (SELECT product_category_name_english FROM category_names WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english ORDER BY count(*) DESC, product_category_name_english LIMIT 1) AS top, coalesce((SELECT count(*) FROM category_names WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english ORDER BY count(*) DESC, product_category_name_english LIMIT 1), 0) AS freq FROM category_names
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(seller_id) AS count, count(DISTINCT seller_id) AS "distinct", (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1), 0) AS freq FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(seller_zip_code_prefix) AS count, count(DISTINCT seller_zip_code_prefix) AS "distinct", (SELECT seller_zip_code_prefix FROM sellers WHERE seller_zip_code_prefix IS NOT NULL GROUP BY seller_zip_code_prefix ORDER BY count(*) DESC, seller_zip_code_prefix LIMIT 1) AS top, coalesce((SELECT count(*) FROM sellers WHERE seller_zip_code_prefix IS NOT NULL GROUP BY seller_zip_code_prefix ORDER BY count(*) DESC, seller_zip_code_prefix LIMIT 1), 0) AS freq FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(seller_city) AS count, count(DISTINCT seller_city) AS "distinct", (SELECT seller_city FROM sellers WHERE seller_city IS NOT NULL GROUP BY seller_city ORDER BY count(*) DESC, seller_city LIMIT 1) AS top, coalesce((SELECT count(*) FROM sellers WHERE seller_city IS NOT NULL GROUP BY seller_city ORDER BY count(*) DESC, seller_city LIMIT 1), 0) AS freq FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(seller_state) AS count, count(DISTINCT seller_state) AS "distinct", (SELECT seller_state FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state ORDER BY count(*) DESC, seller_state LIMIT 1) AS top, coalesce((SELECT count(*) FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state ORDER BY count(*) DESC, seller_state LIMIT 1), 0) AS freq FROM sellers
UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(review_id) AS count, count(DISTINCT review_id) AS "distinct", (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id ORDER BY count(*) DESC, review_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id ORDER BY count(*) DESC, review_id LIMIT 1), 0) AS freq FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(order_id) AS count, count(DISTINCT order_id) AS "distinct", (SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id ORDER BY count(*) DESC, order_id LIMIT 1), 0) AS freq FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(review_comment_title) AS count, count(DISTINCT review_comment_title) AS "distinct", (SELECT review_comment_title FROM order_reviews WHERE review_comment_title IS NOT NULL GROUP BY review_comment_title ORDER BY count(*) DESC, review_comment_title LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_reviews WHERE review_comment_title IS NOT NULL GROUP BY review_comment_title ORDER BY count(*) DESC, review_comment_title LIMIT 1), 0) AS freq FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(review_comment_message) AS count, count(DISTINCT review_comment_message) AS "distinct", (SELECT review_comment_message FROM order_reviews WHERE review_comment_message IS NOT NULL GROUP BY review_comment_message ORDER BY count(*) DESC, review_comment_message LIMIT 1) AS top, coalesce((SELECT count(*) FROM order_reviews WHERE review_comment_message IS NOT NULL GROUP BY review_comment_message ORDER BY count(*) DESC, review_comment_message LIMIT 1), 0) AS freq FROM order_reviews
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(geolocation_zip_code_prefix) AS count, count(DISTINCT geolocation_zip_code_prefix) AS "distinct", (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_zip_code_prefix LIMIT 1) AS top, coalesce((SELECT count(*) FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_zip_code_prefix LIMIT 1), 0) AS freq FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(geolocation_city) AS count, count(DISTINCT geolocation_city) AS "distinct", (SELECT geolocation_city FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY geolocation_city ORDER BY count(*) DESC, geolocation_city LIMIT 1) AS top, coalesce((SELECT count(*) FROM geolocation WHERE geolocation_city IS NOT NULL GROUP BY geolocation_city ORDER BY count(*) DESC, geolocation_city LIMIT 1), 0) AS freq FROM geolocation
UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(geolocation_state) AS count, count(DISTINCT geolocation_state) AS "distinct", (SELECT geolocation_state FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY geolocation_state ORDER BY count(*) DESC, geolocation_state LIMIT 1) AS top, coalesce((SELECT count(*) FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY geolocation_state ORDER BY count(*) DESC, geolocation_state LIMIT 1), 0) AS freq FROM geolocation
