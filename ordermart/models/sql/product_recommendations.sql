WITH history AS (
    SELECT DISTINCT customer_id, product_id
    FROM purchases JOIN feed_order_items USING (order_id) WHERE purchase_day < '2024-07-01'
),
lists AS (
    SELECT customer_id, least(10, (SELECT count(DISTINCT product_id) FROM history) - count(*)) AS length
    FROM history GROUP BY customer_id
)
SELECT customer_id, unnest(generate_series(1, length))::INT AS position FROM lists
