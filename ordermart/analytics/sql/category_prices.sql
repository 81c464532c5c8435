SELECT category_name, count(*) AS units,
       ((sign(sum(price)) * ((abs(sum(price) * 200)::HUGEINT // count(*) + 1) // 2))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS mean_price,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
       list(price ORDER BY price)[(99 * count(*) + 99) // 100] AS p99_price
FROM typed_items JOIN product_categories USING (product_id)
GROUP BY category_name
