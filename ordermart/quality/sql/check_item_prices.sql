WITH usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM typed_items WHERE price > 0 GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, usual_price, if(price <= 0, 'not_positive', 'too_high') AS finding
FROM typed_items LEFT JOIN usual USING (product_id)
WHERE price <= 0 OR price >= usual_price::DECIMAL(28, 2) * 20
