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
),
customer_orders AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state
    FROM approved_orders o JOIN fenced_lines l ON o.order_id = l.order_id
    JOIN buyers b ON o.customer_id = b.customer_id
),
person_metrics AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase,
           count(order_id) AS frequency, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS monetary
    FROM customer_orders WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
),
person_count AS (SELECT count(*) AS n FROM person_metrics),
person_base AS (
    SELECT customer_unique_id, (((epoch_us((SELECT max(last_purchase) FROM person_metrics)) - epoch_us(last_purchase)) - ((((epoch_us((SELECT max(last_purchase) FROM person_metrics)) - epoch_us(last_purchase)) % 86400000000) + 86400000000) % 86400000000)) // 86400000000) AS recency, frequency, monetary,
           CAST(monetary * 100 AS BIGINT) AS cents,
           row_number() OVER (ORDER BY frequency, customer_unique_id) AS frank
    FROM person_metrics
),
rec_pos AS (
    SELECT recency AS v, row_number() OVER (ORDER BY recency) - 1 AS pos FROM person_base
),
rec_ks AS (
    SELECT k, (k * (n - 1)) // 5 AS lo, (k * (n - 1)) % 5 AS r FROM range(0, 6) t(k), person_count
),
rec_edges AS (
    SELECT ks.k, a.v * (5 - ks.r) + coalesce(b.v, a.v) * ks.r AS e5
    FROM rec_ks ks JOIN rec_pos a ON a.pos = ks.lo LEFT JOIN rec_pos b ON b.pos = ks.lo + 1
),
mon_pos AS (
    SELECT cents AS v, row_number() OVER (ORDER BY cents) - 1 AS pos FROM person_base
),
mon_ks AS (
    SELECT k, (k * (n - 1)) // 5 AS lo, (k * (n - 1)) % 5 AS r FROM range(0, 6) t(k), person_count
),
mon_edges AS (
    SELECT ks.k, a.v * (5 - ks.r) + coalesce(b.v, a.v) * ks.r AS e5
    FROM mon_ks ks JOIN mon_pos a ON a.pos = ks.lo LEFT JOIN mon_pos b ON b.pos = ks.lo + 1
),
rec_range AS (SELECT min(recency) AS lo, max(recency) AS hi FROM person_base),
scored AS (
    SELECT pb.customer_unique_id, pb.recency, pb.frequency, pb.monetary,
           CAST(6 - (1 + (SELECT count(*) FROM rec_edges e WHERE e.k BETWEEN 1 AND 4 AND 5 * pb.recency > e.e5)) AS INTEGER) AS recency_score,
           CAST(CASE WHEN pc.n <= 1 THEN 1 ELSE greatest(1, (5 * (pb.frank - 1) + pc.n - 2) // (pc.n - 1)) END AS INTEGER) AS frequency_score,
           CAST(1 + (SELECT count(*) FROM mon_edges e WHERE e.k BETWEEN 1 AND 4 AND 5 * pb.cents > e.e5) AS INTEGER) AS monetary_score,
           CASE WHEN rr.hi = rr.lo THEN NULL ELSE (pb.recency - rr.lo) / CAST(rr.hi - rr.lo AS DOUBLE) END AS churn_probability
    FROM person_base pb, person_count pc, rec_range rr
),
rfm AS (
    SELECT customer_unique_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
           CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_score,
           CASE WHEN recency_score + frequency_score + monetary_score >= 12 THEN 'Premium'
                WHEN recency_score + frequency_score + monetary_score >= 9 THEN 'Regular'
                WHEN recency_score + frequency_score + monetary_score >= 6 THEN 'Needs Attention'
                ELSE 'Churned' END AS segment,
           churn_probability
    FROM scored
),
rfm_out AS (
    SELECT *,
           CASE segment WHEN 'Premium' THEN 'Reward loyalty: offer early access and a members-only perk'
                        WHEN 'Regular' THEN 'Encourage the next order with a time-limited discount'
                        WHEN 'Needs Attention' THEN 'Re-engage with a personalised win-back offer'
                        ELSE 'Send a last-chance reactivation offer' END AS recommendation FROM rfm
)
SELECT m.order_id, m.order_item_id, m.payment_sequential, m.review_id, m.customer_unique_id,
       CAST(CASE WHEN r.segment IS NULL THEN NULL WHEN r.segment = 'Churned' THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM master_nb m LEFT JOIN rfm_out r ON m.customer_unique_id = r.customer_unique_id
