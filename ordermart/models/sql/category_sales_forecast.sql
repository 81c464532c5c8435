WITH sold AS (
    SELECT category_name, purchase_day AS day, price
    FROM typed_items JOIN purchases USING (order_id) JOIN product_categories USING (product_id)
),
grid AS (
    SELECT DISTINCT category_name, DATE '2024-10-01' + unnest(range(28))::INT AS day
    FROM sold WHERE sold.day < '2024-10-01'
)
SELECT category_name, day, coalesce(sum(price), 0)::DECIMAL(28, 2) AS actual_sales
FROM grid LEFT JOIN sold USING (category_name, day)
GROUP BY category_name, day
