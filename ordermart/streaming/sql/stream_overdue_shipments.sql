SELECT order_id, min(changed_at) FILTER (order_status = 'invoiced') + INTERVAL 120 HOUR AS deadline,
       min(changed_at) FILTER (order_status IN ('shipped', 'delivered', 'canceled')) AS closed_at
FROM order_updates
GROUP BY order_id
HAVING deadline < (SELECT max(changed_at) FROM order_updates) AND (closed_at IS NULL OR closed_at > deadline)
