SELECT b.customer_unique_id, count(*) AS orders
FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
WHERE o.order_approved_at IS NOT NULL
GROUP BY b.customer_unique_id
