SELECT DISTINCT product_category_name, product_category_name AS product_category_name_english
FROM feed_products
WHERE product_category_name IS NOT NULL
