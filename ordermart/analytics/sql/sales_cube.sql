SELECT grouping(quarter, category_name, seller_state)::INT AS level, quarter, category_name, seller_state,
       count(*) AS units, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(28, 2) AS sales,
       sum(freight_value)::DECIMAL(28, 2) AS freight
FROM (
    SELECT *, strftime(ship_by, '%Y-Q') || quarter(ship_by) AS quarter, product_category_name AS category_name
    FROM loaded_items
)
GROUP BY CUBE (quarter, category_name, seller_state)
HAVING units > 0
