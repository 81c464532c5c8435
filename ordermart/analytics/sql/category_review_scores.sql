SELECT category_name,
       CASE delivered_at::DATE > estimated_at::DATE WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END
           AS delivery,
       count(*) AS review_count, sum(review_score)::DOUBLE / count(*) AS mean_score,
       count(*) FILTER (review_score <= 2) / count(*) AS low_share
FROM typed_reviews
JOIN typed_orders USING (order_id)
JOIN (SELECT DISTINCT order_id, category_name FROM feed_order_items JOIN product_categories USING (product_id))
    USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY category_name, delivery
