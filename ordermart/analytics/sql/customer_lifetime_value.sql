WITH aged AS (
    SELECT *, purchase_day - min(purchase_day) OVER (PARTITION BY customer_unique_id) AS age
    FROM purchases
    JOIN (SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM feed_customers GROUP BY customer_id)
        USING (customer_id)
)
SELECT customer_unique_id, count(DISTINCT customer_id) AS account_count, count(*) AS order_count,
       min(purchase_day) AS first_day, max(purchase_day) AS last_day,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS lifetime_value,
       coalesce(sum(paid) FILTER (age < 90), 0)::DECIMAL(28, 2) AS value_90d,
       coalesce(sum(paid) FILTER (age < 365), 0)::DECIMAL(28, 2) AS value_365d
FROM aged
GROUP BY customer_unique_id
