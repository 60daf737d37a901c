WITH dated AS (
    SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date
    FROM shop_orders WHERE order_approved_at IS NOT NULL
),
spent AS (
    SELECT order_id, SUM(price) AS price
    FROM (SELECT order_id, order_item_id, MAX(price) AS price FROM order_lines GROUP BY 1, 2)
    GROUP BY 1
)
SELECT purchase_date, COUNT(*) AS orders, CAST(COALESCE(SUM(price), 0) AS DECIMAL(22, 2)) AS revenue
FROM dated LEFT JOIN spent USING (order_id)
GROUP BY 1
