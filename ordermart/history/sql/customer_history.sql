WITH states AS (
    SELECT DISTINCT ON (customer_id, changed_at) customer_id, customer_unique_id,
           customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state,
           changed_at AS valid_from
    FROM (SELECT * FROM customer_updates UNION ALL BY NAME SELECT * FROM feed_customers)
    ORDER BY update_id DESC, customer_unique_id, zip_code_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST
),
starts AS (
    SELECT * FROM states
    QUALIFY [customer_unique_id, zip_code_prefix, city, state] IS DISTINCT FROM
        lag([customer_unique_id, zip_code_prefix, city, state])
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER timeline)::INT AS version, customer_unique_id, zip_code_prefix, city, state,
       valid_from, lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
