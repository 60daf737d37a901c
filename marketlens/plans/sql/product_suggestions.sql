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
customer_orders AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date, l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value, b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state
    FROM approved_orders o JOIN fenced_lines l ON o.order_id = l.order_id
    JOIN buyers b ON o.customer_id = b.customer_id
),
baskets AS (SELECT DISTINCT order_id, product_id FROM customer_orders),
owned AS (SELECT DISTINCT customer_unique_id, product_id FROM customer_orders),
pairs AS (
    SELECT a.product_id AS partner_of, b.product_id, COUNT(*) AS strength
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
partners AS (
    SELECT * FROM pairs
    QUALIFY ROW_NUMBER() OVER (PARTITION BY partner_of ORDER BY strength DESC, product_id) <= 5
),
candidates AS (
    SELECT o.customer_unique_id, p.product_id, CAST(SUM(p.strength) AS BIGINT) AS score
    FROM owned o JOIN partners p ON o.product_id = p.partner_of
    WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_unique_id = o.customer_unique_id AND x.product_id = p.product_id)
    GROUP BY 1, 2
)
SELECT customer_unique_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id) AS INTEGER) AS suggestion_rank,
       product_id, score
FROM candidates
QUALIFY suggestion_rank <= 5
