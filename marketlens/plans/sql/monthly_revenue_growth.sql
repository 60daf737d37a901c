WITH approved_orders AS (
    SELECT * FROM shop_orders WHERE order_approved_at IS NOT NULL
), line_fence AS (
    SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(price * 100 AS BIGINT), 0.75) AS q3
    FROM order_lines WHERE price IS NOT NULL
),
fenced_lines AS (
    SELECT l.* FROM order_lines l, line_fence f
    WHERE CAST(l.price * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(l.price * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
),
monthly AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, CAST(sum(l.price) AS DECIMAL(22,2)) AS revenue
    FROM approved_orders o JOIN fenced_lines l ON o.order_id = l.order_id
    GROUP BY 1
)
SELECT year_month, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY year_month) = 0 THEN NULL
            ELSE (CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY year_month) AS DOUBLE) - 1) * 100 END AS growth_pct
FROM monthly
