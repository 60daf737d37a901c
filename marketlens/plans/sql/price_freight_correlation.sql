WITH line_fence AS (
    SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(price * 100 AS BIGINT), 0.75) AS q3
    FROM order_lines WHERE price IS NOT NULL
),
fenced_lines AS (
    SELECT l.* FROM order_lines l, line_fence f
    WHERE CAST(l.price * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(l.price * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
),
vals AS (SELECT CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
                CAST(order_item_id AS DOUBLE) AS order_item_id FROM fenced_lines),
pairs AS (
    SELECT 'price' AS col_a, 'freight_value' AS col_b, price AS a, freight_value AS b FROM vals
    UNION ALL SELECT 'freight_value', 'price', freight_value, price FROM vals
    UNION ALL SELECT 'price', 'order_item_id', price, order_item_id FROM vals
    UNION ALL SELECT 'order_item_id', 'price', order_item_id, price FROM vals
    UNION ALL SELECT 'freight_value', 'order_item_id', freight_value, order_item_id FROM vals
    UNION ALL SELECT 'order_item_id', 'freight_value', order_item_id, freight_value FROM vals
    UNION ALL SELECT 'price', 'price', price, price FROM vals
    UNION ALL SELECT 'freight_value', 'freight_value', freight_value, freight_value FROM vals
    UNION ALL SELECT 'order_item_id', 'order_item_id', order_item_id, order_item_id FROM vals
),
stats AS (
    SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
           covar_samp(a, b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS c,
           stddev_samp(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sa,
           stddev_samp(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS sb
    FROM pairs GROUP BY col_a, col_b
)
SELECT col_a, col_b,
       CASE WHEN n < 2 OR sa = 0 OR sb = 0 OR sa IS NULL OR sb IS NULL THEN NULL
            WHEN col_a = col_b THEN 1.0 ELSE c / (sa * sb) END AS corr
FROM stats
