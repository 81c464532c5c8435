SELECT row_number() OVER (ORDER BY sum(price) DESC, product_category_name)::INT AS position,
       product_category_name AS category_name, count(*) AS units, sum(price)::DECIMAL(28, 2) AS total_sales
FROM loaded_items
GROUP BY product_category_name
QUALIFY position <= 10
