SELECT product_category_name AS category_name, sum(price)::DECIMAL(28, 2) AS total_sales
FROM loaded_items
GROUP BY ALL
ORDER BY total_sales DESC, category_name
LIMIT 10
