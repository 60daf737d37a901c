SELECT p.product_id,
       coalesce(c.product_category_name_english, 'Unknown') AS product_category_name,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       coalesce(c.product_category_name_english, 'Unknown') AS product_category_name_english
FROM products p FULL OUTER JOIN category_names c ON p.product_category_name = c.product_category_name
