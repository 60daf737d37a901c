WITH approved_orders AS (
    SELECT * FROM shop_orders WHERE order_approved_at IS NOT NULL
),
clean_orders AS (SELECT DISTINCT * FROM approved_orders),
delivered AS (
    SELECT order_id, (((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) - ((((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) % 86400000000) + 86400000000) % 86400000000)) // 86400000000) AS delay_days
    FROM clean_orders WHERE order_delivered_customer_date IS NOT NULL
)
SELECT d.delay_days, count(*) AS reviews, avg(CAST(r.review_score AS DOUBLE)) AS avg_score
FROM delivered d JOIN order_reviews r ON d.order_id = r.order_id
GROUP BY d.delay_days
