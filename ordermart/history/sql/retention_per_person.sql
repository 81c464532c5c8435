WITH RECURSIVE links AS (
    SELECT customer_id, customer_unique_id FROM feed_customers
    UNION SELECT customer_id, customer_unique_id FROM customer_updates
),
reach AS (
    SELECT customer_id, customer_id AS other FROM links
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN links a ON a.customer_id = reach.other JOIN links b USING (customer_unique_id)
),
people AS (
    SELECT count(DISTINCT purchase_month) AS months
    FROM loaded_orders
    JOIN (SELECT customer_id, min(other) AS person FROM reach GROUP BY customer_id) USING (customer_id)
    GROUP BY person
)
SELECT count(*) AS total_customers, count(*) FILTER (months > 1) AS repeat_customers,
       repeat_customers / nullif(total_customers, 0) AS retention_rate
FROM people
