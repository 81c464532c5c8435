SELECT purchase_month AS month, sum(paid)::DECIMAL(28, 2) AS payment_value
FROM loaded_orders JOIN order_payments USING (order_id)
GROUP BY ALL
ORDER BY month
