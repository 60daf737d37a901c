SELECT l.*, p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM order_lines l JOIN products p ON l.product_id = p.product_id
