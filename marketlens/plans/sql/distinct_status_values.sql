SELECT DISTINCT order_status FROM shop_orders
