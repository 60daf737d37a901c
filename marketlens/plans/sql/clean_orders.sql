WITH approved_orders AS (
    SELECT * FROM shop_orders WHERE order_approved_at IS NOT NULL
),
clean_orders AS (SELECT DISTINCT * FROM approved_orders)
SELECT * FROM clean_orders
