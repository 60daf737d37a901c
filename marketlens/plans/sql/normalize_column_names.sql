SELECT CAST(position AS INTEGER) AS position, original_name, normalized_name
FROM (VALUES (1, 'order_id', 'order_id'),
       (2, 'customer_id', 'customer_id'),
       (3, 'order_status', 'order_status'),
       (4, 'order_purchase_timestamp', 'order_purchase_timestamp'),
       (5, 'order_approved_at', 'order_approved_at'),
       (6, 'order_delivered_carrier_date', 'order_delivered_carrier_date'),
       (7, 'order_delivered_customer_date', 'order_delivered_customer_date'),
       (8, 'order_estimated_delivery_date', 'order_estimated_delivery_date'),
       (9, 'order_item_id', 'order_item_id'),
       (10, 'product_id', 'product_id'),
       (11, 'seller_id', 'seller_id'),
       (12, 'shipping_limit_date', 'shipping_limit_date'),
       (13, 'price', 'price'),
       (14, 'freight_value', 'freight_value'),
       (15, 'payment_sequential', 'payment_sequential'),
       (16, 'payment_type', 'payment_type'),
       (17, 'payment_installments', 'payment_installments'),
       (18, 'payment_value', 'payment_value'),
       (19, 'customer_unique_id', 'customer_unique_id'),
       (20, 'customer_zip_code_prefix', 'customer_zip_code_prefix'),
       (21, 'customer_city', 'customer_city'),
       (22, 'customer_state', 'customer_state'),
       (23, 'product_category_name', 'product_category_name'),
       (24, 'product_name_lenght', 'product_name_lenght'),
       (25, 'product_description_lenght', 'product_description_lenght'),
       (26, 'product_photos_qty', 'product_photos_qty'),
       (27, 'product_weight_g', 'product_weight_g'),
       (28, 'product_length_cm', 'product_length_cm'),
       (29, 'product_height_cm', 'product_height_cm'),
       (30, 'product_width_cm', 'product_width_cm'),
       (31, 'seller_zip_code_prefix', 'seller_zip_code_prefix'),
       (32, 'seller_city', 'seller_city'),
       (33, 'seller_state', 'seller_state'),
       (34, 'review_id', 'review_id'),
       (35, 'review_score', 'review_score'),
       (36, 'review_comment_title', 'review_comment_title'),
       (37, 'review_comment_message', 'review_comment_message'),
       (38, 'review_creation_date', 'review_creation_date'),
       (39, 'review_answer_timestamp', 'review_answer_timestamp'),
       (40, 'delivery_time', 'delivery_time'),
       (41, 'total_order_value', 'total_order_value'),
       (42, 'order_month', 'order_month'),
       (43, 'order_year', 'order_year')) t(position, original_name, normalized_name)
