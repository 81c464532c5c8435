WITH orphans AS (
    SELECT 'feed_orders' AS child_table, 'customer_id' AS child_column, customer_id AS missing_value
    FROM feed_orders ANTI JOIN feed_customers USING (customer_id)
    UNION ALL
    SELECT 'feed_order_items', 'order_id', order_id FROM feed_order_items ANTI JOIN feed_orders USING (order_id)
    UNION ALL SELECT 'feed_payments', 'order_id', order_id FROM feed_payments ANTI JOIN feed_orders USING (order_id)
    UNION ALL SELECT 'feed_reviews', 'order_id', order_id FROM feed_reviews ANTI JOIN feed_orders USING (order_id)
    UNION ALL
    SELECT 'feed_order_items', 'product_id', product_id FROM feed_order_items ANTI JOIN feed_products USING (product_id)
    UNION ALL
    SELECT 'feed_order_items', 'seller_id', seller_id FROM feed_order_items ANTI JOIN feed_sellers USING (seller_id)
    UNION ALL
    SELECT 'feed_products', 'product_category_name', product_category_name
    FROM feed_products ANTI JOIN feed_translation USING (product_category_name)
)
SELECT *, count(*) AS n FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
