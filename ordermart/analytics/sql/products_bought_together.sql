WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM feed_order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       together / a.baskets AS confidence_a, together / b.baskets AS confidence_b,
       together * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING together >= 3
