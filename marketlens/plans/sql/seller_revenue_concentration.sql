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
clean_lines AS (SELECT DISTINCT * FROM fenced_lines),
per_seller AS (
    SELECT seller_id, CAST(sum(price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
    FROM clean_lines WHERE seller_id IS NOT NULL GROUP BY seller_id
),
total AS (SELECT CAST(sum(price) AS DOUBLE) AS t FROM clean_lines),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue, lines
    FROM per_seller ORDER BY rank LIMIT 10
)
SELECT rank, seller_id, revenue, lines, CAST(revenue AS DOUBLE) * 100.0 / t AS share_pct,
       sum(CAST(revenue AS DOUBLE) * 100.0 / t) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share_pct
FROM top, total ORDER BY rank
