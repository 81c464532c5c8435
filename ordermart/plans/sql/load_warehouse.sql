WITH totals(table_name, row_count, offered, amount) AS (
    SELECT 'dim_date', count(DISTINCT moment::DATE), NULL, NULL FROM valid_times
    UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM distinct_customers
    UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM distinct_sellers
    UNION ALL SELECT 'dim_category', count(*), NULL, NULL FROM (SELECT DISTINCT * FROM feed_translation)
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM translated_products
    UNION ALL SELECT 'dim_payment_type', count(DISTINCT payment_type), NULL, NULL FROM feed_payments
    UNION ALL SELECT 'dim_review_score', count(DISTINCT review_score), NULL, NULL FROM feed_reviews
    UNION ALL SELECT 'fact_orders', count(*), (SELECT count(*) FROM typed_orders), NULL FROM loaded_orders
    UNION ALL SELECT 'fact_order_items', count(*), (SELECT count(*) FROM typed_items), sum(price) FROM loaded_items
    UNION ALL SELECT 'fact_payments', count(*), count(*), sum(payment_value) FROM distinct_payments
    UNION ALL SELECT 'fact_reviews', count(*), (SELECT count(*) FROM typed_reviews), NULL FROM loaded_reviews
)
SELECT table_name, row_count, coalesce(offered - row_count, 0) AS rejected_count, amount::DECIMAL(28, 2) AS amount
FROM totals
