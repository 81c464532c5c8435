SELECT product_id, product_category_name AS category_name, product_category_name_english AS category_name_en,
       product_name_length AS name_length, product_description_length AS description_length,
       product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm
FROM translated_products
