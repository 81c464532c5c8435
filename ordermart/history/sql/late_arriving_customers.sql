SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix, customer_city AS city,
       customer_state AS state, update_id IS NULL AS still_unknown, order_count
FROM (
    SELECT customer_id, count(*) AS order_count
    FROM typed_orders ANTI JOIN feed_customers USING (customer_id) GROUP BY customer_id
)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM customer_updates ORDER BY changed_at DESC, update_id DESC)
    USING (customer_id)
