SELECT order_id, delivered_at::DATE > estimated_at::DATE AS was_late
FROM purchases
WHERE purchase_day >= '2024-07-01' AND was_late IS NOT NULL
