WITH placed AS (
    SELECT DISTINCT ON (order_id) purchase_month, paid, first_state,
           if(u.update_id IS NULL, first_state, u.customer_state) AS state
    FROM purchases o
    LEFT JOIN (SELECT customer_id, min(customer_state) AS first_state FROM feed_customers GROUP BY customer_id) c
        ON c.customer_id = o.customer_id
    LEFT JOIN customer_updates u ON u.customer_id = o.customer_id AND u.changed_at <= o.purchased_at
    ORDER BY u.changed_at DESC, u.update_id DESC
)
SELECT purchase_month AS month, state, count(*) AS order_count, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (state IS DISTINCT FROM first_state) AS moved_orders
FROM placed
GROUP BY purchase_month, state
