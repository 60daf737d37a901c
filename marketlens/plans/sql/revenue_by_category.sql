WITH line_fence AS (
    SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.25) AS q1,
           quantile_cont(CAST(price * 100 AS BIGINT), 0.75) AS q3
    FROM order_lines WHERE price IS NOT NULL
),
fenced_lines AS (
    SELECT l.* FROM order_lines l, line_fence f
    WHERE CAST(l.price * 100 AS BIGINT) >= f.q1 - 1.5 * (f.q3 - f.q1)
      AND CAST(l.price * 100 AS BIGINT) <= f.q3 + 1.5 * (f.q3 - f.q1)
), products_t AS (
    SELECT p.product_id,
           coalesce(c.product_category_name_english, 'Unknown') AS product_category_name,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
           coalesce(c.product_category_name_english, 'Unknown') AS product_category_name_english
    FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
)
SELECT p.product_category_name_english, CAST(sum(l.price) AS DECIMAL(22,2)) AS revenue
FROM fenced_lines l JOIN products_t p ON l.product_id = p.product_id
GROUP BY 1
