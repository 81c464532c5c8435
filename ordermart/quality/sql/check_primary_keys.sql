WITH yielded AS (
    SELECT 'fact_orders' AS table_name, order_id AS record_id, 0 AS line_no
    FROM feed_orders JOIN distinct_customers USING (customer_id)
    UNION ALL
    SELECT 'fact_order_items', order_id, order_item_id
    FROM feed_order_items JOIN distinct_sellers USING (seller_id) JOIN translated_products USING (product_id)
    UNION ALL SELECT 'fact_payments', order_id, payment_sequential FROM feed_payments
    UNION ALL SELECT 'fact_reviews', review_id, 0 FROM feed_reviews
)
SELECT *, count(*) AS n FROM yielded GROUP BY ALL HAVING n > 1
