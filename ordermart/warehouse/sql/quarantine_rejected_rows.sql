SELECT 'feed_orders' AS feed, order_id, 0 AS order_item_id,
       CASE (SELECT count(*) FROM distinct_customers c WHERE c.customer_id = o.customer_id)
           WHEN 0 THEN 'unknown_customer'
           WHEN 1 THEN if(order_approved_at IS NULL, 'not_approved', 'bad_time')
           ELSE 'ambiguous_customer' END AS reason,
       coalesce(paid, 0)::DECIMAL(28, 2) AS amount
FROM typed_orders o LEFT JOIN order_payments USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM loaded_orders)
UNION ALL
SELECT 'feed_order_items', order_id, order_item_id,
       CASE WHEN product_id NOT IN (SELECT product_id FROM feed_products) THEN 'unknown_product'
            WHEN product_id NOT IN (SELECT product_id FROM translated_products) THEN 'untranslated_product'
            WHEN (SELECT count(*) FROM translated_products p WHERE p.product_id = i.product_id) > 1
                THEN 'ambiguous_product'
            WHEN seller_id NOT IN (SELECT seller_id FROM feed_sellers) THEN 'unknown_seller'
            WHEN (SELECT count(*) FROM distinct_sellers s WHERE s.seller_id = i.seller_id) > 1 THEN 'ambiguous_seller'
            ELSE 'bad_time' END,
       price
FROM typed_items i ANTI JOIN loaded_items USING (order_id, order_item_id)
