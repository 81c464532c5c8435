WITH RECURSIVE links AS (
    SELECT customer_id, customer_unique_id FROM feed_customers
    UNION SELECT customer_id, customer_unique_id FROM customer_updates
),
reach AS (
    SELECT customer_id, customer_id AS other FROM links
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN links a ON a.customer_id = reach.other JOIN links b USING (customer_unique_id)
)
SELECT reach.customer_id, min(other) AS identity_id, count(DISTINCT other) AS account_count,
       count(DISTINCT customer_unique_id) AS person_id_count
FROM reach JOIN links ON links.customer_id = reach.other
GROUP BY reach.customer_id
