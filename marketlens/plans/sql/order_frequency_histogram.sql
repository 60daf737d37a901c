WITH per_person AS (
    SELECT b.customer_unique_id, count(*) AS orders
    FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
    WHERE o.order_approved_at IS NOT NULL
    GROUP BY b.customer_unique_id
),
rng AS (
    SELECT CASE WHEN min(orders) = max(orders) THEN min(orders) - 0.5 ELSE CAST(min(orders) AS DOUBLE) END AS lo,
           CASE WHEN min(orders) = max(orders) THEN max(orders) + 0.5 ELSE CAST(max(orders) AS DOUBLE) END AS hi
    FROM per_person
),
bins AS (
    SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 10) AS bin_start,
           CASE WHEN b = 10 THEN hi ELSE lo + b * ((hi - lo) / 10) END AS bin_end
    FROM range(1, 11) t(b), rng
)
SELECT bins.bin, bins.bin_start, bins.bin_end,
       (SELECT count(*) FROM per_person p
        WHERE p.orders >= bins.bin_start AND (p.orders < bins.bin_end OR bins.bin = 10)) AS persons
FROM bins
