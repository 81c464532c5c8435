WITH gaps AS (
    SELECT order_id, unnest(['approval_before_purchase', 'carrier_before_approval', 'delivery_before_carrier']) AS rule,
           unnest([datediff('second', approved_at, purchased_at), datediff('second', carrier_at, approved_at),
                   datediff('second', delivered_at, carrier_at)]) AS gap_seconds
    FROM typed_orders
)
SELECT * FROM gaps WHERE gap_seconds > 0
UNION ALL
SELECT order_id, if(order_status = 'delivered', 'delivered_without_time', 'time_without_delivered'), NULL
FROM typed_orders
WHERE (order_status = 'delivered') = (order_delivered_customer_date IS NULL)
