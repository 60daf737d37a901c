WITH approved_orders AS (
    SELECT * FROM shop_orders WHERE order_approved_at IS NOT NULL
),
clean_orders AS (SELECT DISTINCT * FROM approved_orders),
delivered AS (
    SELECT b.customer_state, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
           (((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) - ((((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) % 86400000000) + 86400000000) % 86400000000)) // 86400000000) AS days_late
    FROM clean_orders o JOIN buyers b ON o.customer_id = b.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND b.customer_state IS NOT NULL
)
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) * 100.0 / count(*) AS late_pct,
       avg(CAST(days_late AS DOUBLE)) FILTER (WHERE late) AS avg_days_late
FROM delivered GROUP BY customer_state
