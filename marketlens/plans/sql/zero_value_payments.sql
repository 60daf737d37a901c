SELECT * FROM order_payments WHERE payment_value = 0
