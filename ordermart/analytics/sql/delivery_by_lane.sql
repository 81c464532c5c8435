WITH parcels AS (
    SELECT coalesce((SELECT min(seller_state) FROM feed_sellers s WHERE s.seller_id = i.seller_id), 'unknown')
               AS seller_state,
           coalesce((SELECT min(customer_state) FROM feed_customers c WHERE c.customer_id = o.customer_id), 'unknown')
               AS customer_state,
           freight, (delivered_at::DATE - purchase_day)::INT AS days, delivered_at::DATE > estimated_at::DATE AS late
    FROM (SELECT order_id, seller_id, sum(freight_value) AS freight FROM typed_items GROUP BY ALL) i
    JOIN purchases o USING (order_id)
    WHERE delivered_at IS NOT NULL AND estimated_at IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS shipments, sum(freight)::DECIMAL(28, 2) AS freight,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) / count(*) AS late_share
FROM parcels
GROUP BY seller_state, customer_state
