-- The feeds with typed times, and the rows that the warehouse admits. Every other statement may use these.
time_texts AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text FROM feed_orders
    UNION SELECT shipping_limit_date FROM feed_order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp]) FROM feed_reviews
),
valid_times AS (
    SELECT text, moment
    FROM (SELECT text, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment FROM time_texts)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND year(moment) >= 1
),
typed_orders AS (
    SELECT o.*, p.moment AS purchased_at, a.moment AS approved_at, c.moment AS carrier_at,
           d.moment AS delivered_at, e.moment AS estimated_at,
           p.moment::DATE AS purchase_day, date_trunc('month', p.moment)::DATE AS purchase_month
    FROM (SELECT DISTINCT * FROM feed_orders) o
    LEFT JOIN valid_times p ON p.text = o.order_purchase_timestamp
    LEFT JOIN valid_times a ON a.text = o.order_approved_at
    LEFT JOIN valid_times c ON c.text = o.order_delivered_carrier_date
    LEFT JOIN valid_times d ON d.text = o.order_delivered_customer_date
    LEFT JOIN valid_times e ON e.text = o.order_estimated_delivery_date
),
typed_items AS (
    SELECT i.*, t.moment AS ship_by
    FROM (SELECT DISTINCT * FROM feed_order_items) i LEFT JOIN valid_times t ON t.text = i.shipping_limit_date
),
typed_reviews AS (
    SELECT r.*, c.moment AS created_at, a.moment AS answered_at
    FROM (SELECT DISTINCT * FROM feed_reviews) r
    LEFT JOIN valid_times c ON c.text = r.review_creation_date
    LEFT JOIN valid_times a ON a.text = r.review_answer_timestamp
),
distinct_payments AS (SELECT DISTINCT * FROM feed_payments),
distinct_customers AS (SELECT DISTINCT * FROM feed_customers),
distinct_sellers AS (SELECT DISTINCT * FROM feed_sellers),
translated_products AS (
    SELECT * FROM feed_products JOIN (SELECT DISTINCT * FROM feed_translation) USING (product_category_name)
),
product_categories AS (
    SELECT product_id, min(product_category_name) AS category_name
    FROM feed_products WHERE product_category_name IS NOT NULL GROUP BY product_id
),
order_payments AS (SELECT order_id, sum(payment_value) AS paid FROM distinct_payments GROUP BY order_id),
purchases AS (SELECT * FROM typed_orders LEFT JOIN order_payments USING (order_id) WHERE purchased_at IS NOT NULL),
loaded_orders AS (
    SELECT *
    FROM typed_orders
    JOIN (SELECT * FROM distinct_customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1) USING (customer_id)
    WHERE purchased_at IS NOT NULL AND approved_at IS NOT NULL AND estimated_at IS NOT NULL
      AND (order_delivered_carrier_date IS NULL OR carrier_at IS NOT NULL)
      AND (order_delivered_customer_date IS NULL OR delivered_at IS NOT NULL)
),
loaded_items AS (
    SELECT *
    FROM typed_items
    JOIN (SELECT * FROM translated_products QUALIFY count(*) OVER (PARTITION BY product_id) = 1) USING (product_id)
    JOIN (SELECT * FROM distinct_sellers QUALIFY count(*) OVER (PARTITION BY seller_id) = 1) USING (seller_id)
    WHERE ship_by IS NOT NULL
),
loaded_reviews AS (
    SELECT *
    FROM (SELECT * FROM typed_reviews QUALIFY count(*) OVER (PARTITION BY review_id) = 1)
    WHERE created_at IS NOT NULL AND answered_at IS NOT NULL AND order_id IN (SELECT order_id FROM loaded_orders)
)
