WITH live AS (SELECT * FROM purchases WHERE order_status <> 'canceled'),
days AS (SELECT unnest(generate_series(min(purchase_day), max(purchase_day), INTERVAL 1 DAY))::DATE AS day FROM live)
SELECT day, count(order_id) AS open_orders, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS open_value,
       count(*) FILTER (estimated_at::DATE < day) AS overdue_orders
FROM days LEFT JOIN live ON purchase_day <= day AND day < coalesce(delivered_at::DATE, 'infinity'::DATE)
GROUP BY day
