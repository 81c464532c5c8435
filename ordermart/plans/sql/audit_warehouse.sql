WITH stored(table_name, column_name, value, width) AS (
    SELECT 'dim_customer', unnest(['customer_id', 'customer_unique_id', 'zip_code_prefix', 'city', 'state']),
           unnest([customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state]),
           unnest([32, 32, 10, 100, 10])
    FROM distinct_customers
    UNION ALL
    SELECT 'dim_seller', unnest(['seller_id', 'zip_code_prefix', 'city', 'state']),
           unnest([seller_id, seller_zip_code_prefix, seller_city, seller_state]), unnest([32, 10, 100, 10])
    FROM distinct_sellers
    UNION ALL
    SELECT 'dim_category', unnest(['category_name', 'category_name_en']),
           unnest([product_category_name, product_category_name_english]), 100
    FROM (SELECT DISTINCT * FROM feed_translation)
    UNION ALL SELECT 'dim_product', 'product_id', product_id, 32 FROM translated_products
    UNION ALL SELECT DISTINCT 'dim_payment_type', 'payment_type', payment_type, 50 FROM feed_payments
    UNION ALL SELECT 'fact_orders', 'order_id', order_id, 32 FROM loaded_orders
    UNION ALL SELECT 'fact_orders', 'order_status', order_status, 20 FROM loaded_orders
    UNION ALL SELECT 'fact_order_items', 'order_id', order_id, 32 FROM loaded_items
    UNION ALL SELECT 'fact_payments', 'order_id', order_id, 32 FROM distinct_payments
    UNION ALL SELECT 'fact_reviews', 'review_id', review_id, 32 FROM loaded_reviews
    UNION ALL SELECT 'fact_reviews', 'order_id', order_id, 32 FROM loaded_reviews
)
SELECT table_name, column_name, 'width' AS rule, count(*) AS n FROM stored WHERE length(value) > width GROUP BY ALL
