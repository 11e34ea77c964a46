SELECT p.product_id,
       p.product_category_name AS category_name_pt,
       COALESCE(t.product_category_name_english, 'unknown') AS category_name,
       CAST(p.product_name_lenght AS INTEGER) AS product_name_length,
       CAST(p.product_description_lenght AS INTEGER) AS product_description_length,
       CAST(p.product_photos_qty AS INTEGER) AS product_photos_qty,
       CAST(p.product_weight_g AS DECIMAL(12,2)) AS product_weight_g,
       CAST(p.product_length_cm AS DECIMAL(12,2)) AS product_length_cm,
       CAST(p.product_height_cm AS DECIMAL(12,2)) AS product_height_cm,
       CAST(p.product_width_cm AS DECIMAL(12,2)) AS product_width_cm
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
