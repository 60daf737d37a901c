WITH pay_fence AS (
    SELECT quantile_cont(CAST(payment_value * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(payment_value * 100 AS BIGINT), 0.75) AS q3
    FROM order_payments WHERE payment_value IS NOT NULL
),
clean_payments AS (
    SELECT DISTINCT p.* FROM order_payments p, pay_fence f
    WHERE CAST(p.payment_value * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(p.payment_value * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
      AND NOT (payment_type IS NOT DISTINCT FROM 'not_defined' AND payment_value IS NOT DISTINCT FROM 0)
)
SELECT * FROM clean_payments
