WITH approved_orders AS (
    SELECT * FROM shop_orders WHERE order_approved_at IS NOT NULL
),
line_fence AS (
    SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(price * 100 AS BIGINT), 0.75) AS q3
    FROM order_lines WHERE price IS NOT NULL
),
fenced_lines AS (
    SELECT l.* FROM order_lines l, line_fence f
    WHERE CAST(l.price * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(l.price * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
),
valid_payments AS (
    SELECT * FROM order_payments WHERE NOT (payment_type IS NOT DISTINCT FROM 'not_defined' AND payment_value IS NOT DISTINCT FROM 0)
),
nb_pay_fence AS (
    SELECT quantile_cont(CAST(payment_value * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(payment_value * 100 AS BIGINT), 0.75) AS q3
    FROM valid_payments WHERE payment_value IS NOT NULL
),
nb_payments AS (
    SELECT p.* FROM valid_payments p, nb_pay_fence f
    WHERE CAST(p.payment_value * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(p.payment_value * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
),
kept_products AS (
    SELECT * FROM products
    WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
      AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
),
product_medians AS (
    SELECT quantile_cont(product_length_cm, 0.5) AS ml, quantile_cont(product_height_cm, 0.5) AS mh,
           quantile_cont(product_width_cm, 0.5) AS mw
    FROM kept_products
),
nb_products AS (
    SELECT k.product_id, coalesce(k.product_category_name, 'unknown') AS product_category_name,
           k.product_name_lenght, k.product_description_lenght, k.product_photos_qty, k.product_weight_g,
           coalesce(k.product_length_cm, m.ml) AS product_length_cm,
           coalesce(k.product_height_cm, m.mh) AS product_height_cm,
           coalesce(k.product_width_cm, m.mw) AS product_width_cm
    FROM kept_products k, product_medians m
),
reviews_nb AS (
    SELECT review_id, order_id, review_score,
           coalesce(review_comment_title, 'No Title') AS review_comment_title,
           coalesce(review_comment_message, 'No Message') AS review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM order_reviews
),
master_nb AS (
    SELECT o.order_id,
           o.customer_id,
           o.order_status,
           o.order_purchase_timestamp,
           o.order_approved_at,
           o.order_delivered_carrier_date,
           o.order_delivered_customer_date,
           o.order_estimated_delivery_date,
           l.order_item_id,
           l.product_id,
           l.seller_id,
           l.shipping_limit_date,
           l.price,
           l.freight_value,
           p.payment_sequential,
           p.payment_type,
           p.payment_installments,
           p.payment_value,
           b.customer_unique_id,
           b.customer_zip_code_prefix,
           b.customer_city,
           b.customer_state,
           pr.product_category_name,
           pr.product_name_lenght,
           pr.product_description_lenght,
           pr.product_photos_qty,
           pr.product_weight_g,
           pr.product_length_cm,
           pr.product_height_cm,
           pr.product_width_cm,
           s.seller_zip_code_prefix,
           s.seller_city,
           s.seller_state,
           r.review_id,
           r.review_score,
           r.review_comment_title,
           r.review_comment_message,
           r.review_creation_date,
           r.review_answer_timestamp,
           (((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) - ((((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) % 86400000000) + 86400000000) % 86400000000)) // 86400000000) AS delivery_time,
           l.price + l.freight_value AS total_order_value,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month,
           CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year
    FROM approved_orders o
    JOIN fenced_lines l ON o.order_id = l.order_id
    JOIN nb_payments p ON o.order_id = p.order_id
    JOIN buyers b ON o.customer_id = b.customer_id
    JOIN nb_products pr ON l.product_id = pr.product_id
    JOIN sellers s ON l.seller_id = s.seller_id
    LEFT JOIN reviews_nb r ON o.order_id = r.order_id
)
SELECT * FROM master_nb
