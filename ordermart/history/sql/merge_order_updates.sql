WITH logged AS (
    SELECT order_id, last(order_status ORDER BY changed_at, update_id) AS new_status,
           last(customer_id ORDER BY changed_at, update_id) AS new_customer,
           min(changed_at) FILTER (order_status = 'delivered') AS new_delivery
    FROM order_updates WHERE changed_at >= TIMESTAMP '2025-01-01' GROUP BY order_id
)
SELECT order_id, coalesce(o.customer_id, new_customer) AS customer_id,
       coalesce(new_status, o.order_status) AS order_status,
       strftime(coalesce(new_delivery, delivered_at), '%Y%m%d')::INT AS delivered_date_key,
       CASE WHEN o.customer_id IS NULL THEN 'inserted'
            WHEN new_status <> o.order_status
                OR coalesce(new_delivery, delivered_at)::DATE IS DISTINCT FROM delivered_at::DATE THEN 'updated'
            ELSE 'unchanged' END AS action
FROM typed_orders o FULL JOIN logged USING (order_id)
