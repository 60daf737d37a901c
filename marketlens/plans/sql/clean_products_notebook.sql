WITH kept_products AS (
    SELECT * FROM products
    WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
      AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
),
product_medians AS (
    SELECT quantile_cont(product_length_cm, 0.5) AS ml, quantile_cont(product_height_cm, 0.5) AS mh,
           quantile_cont(product_width_cm, 0.5) AS mw
    FROM kept_products
),
nb_products AS (
    SELECT k.product_id, coalesce(k.product_category_name, 'unknown') AS product_category_name,
           k.product_name_lenght, k.product_description_lenght, k.product_photos_qty, k.product_weight_g,
           coalesce(k.product_length_cm, m.ml) AS product_length_cm,
           coalesce(k.product_height_cm, m.mh) AS product_height_cm,
           coalesce(k.product_width_cm, m.mw) AS product_width_cm
    FROM kept_products k, product_medians m
)
SELECT * FROM nb_products
