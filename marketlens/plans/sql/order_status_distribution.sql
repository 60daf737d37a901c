WITH counts AS (
    SELECT order_status, count(*) AS orders FROM shop_orders
    WHERE order_approved_at IS NOT NULL AND order_status IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, order_status) AS INTEGER) AS rank, order_status, orders
FROM counts ORDER BY rank
