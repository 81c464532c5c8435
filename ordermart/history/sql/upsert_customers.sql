SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
       customer_city AS city, customer_state AS state, update_id AS last_update_id
FROM (SELECT * FROM customer_updates UNION ALL BY NAME SELECT * FROM feed_customers)
ORDER BY changed_at DESC NULLS LAST, update_id DESC, customer_unique_id,
         zip_code_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST
