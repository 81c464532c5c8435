WITH contents AS (
    SELECT order_id, count(*) AS units, count(DISTINCT seller_id) AS sellers, sum(price) AS prices,
           sum(freight_value) AS freights
    FROM typed_items GROUP BY order_id
),
main_payments AS (
    SELECT DISTINCT ON (order_id) order_id, payment_type
    FROM distinct_payments ORDER BY payment_value DESC, payment_sequential
),
last_reviews AS (
    SELECT DISTINCT ON (order_id) order_id, review_score
    FROM typed_reviews WHERE created_at IS NOT NULL ORDER BY created_at DESC, review_score
)
SELECT order_id, order_status, purchase_day, customer_unique_id, customer_state AS state,
       coalesce(units, 0) AS item_count, coalesce(sellers, 0) AS seller_count,
       coalesce(prices, 0)::DECIMAL(28, 2) AS sales, coalesce(freights, 0)::DECIMAL(28, 2) AS freight,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid, payment_type AS main_payment_type, review_score,
       (delivered_at::DATE - purchase_day)::INT AS delivery_days
FROM loaded_orders
LEFT JOIN contents USING (order_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN main_payments USING (order_id)
LEFT JOIN last_reviews USING (order_id)
