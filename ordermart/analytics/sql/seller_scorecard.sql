WITH scores AS (
    SELECT seller_id, sum(review_score)::DOUBLE / count(*) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM feed_order_items) JOIN typed_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT seller_id, count(*) AS units, sum(price)::DECIMAL(28, 2) AS sales, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (carrier_at > ship_by) / nullif(count(carrier_at > ship_by), 0) AS late_share, mean_score
FROM typed_items LEFT JOIN typed_orders USING (order_id) LEFT JOIN scores USING (seller_id)
GROUP BY seller_id, mean_score
