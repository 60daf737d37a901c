SELECT * FROM order_payments WHERE payment_type = 'not_defined'
