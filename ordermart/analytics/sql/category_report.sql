SELECT product_category_name, sum(price)::DECIMAL(28, 2) AS price
FROM loaded_items
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 5
