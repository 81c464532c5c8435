SELECT order_id, last(u.order_status ORDER BY changed_at, update_id) AS order_status,
       max(changed_at) AS last_changed_at,
       min(changed_at) FILTER (u.order_status = 'invoiced') AS invoiced_at,
       min(changed_at) FILTER (u.order_status = 'shipped') AS shipped_at,
       min(changed_at) FILTER (u.order_status = 'delivered') AS delivered_at,
       min(changed_at) FILTER (u.order_status = 'canceled') AS canceled_at,
       count(DISTINCT update_id) AS update_count
FROM order_updates u
GROUP BY order_id
