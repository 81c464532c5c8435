SELECT year(purchased_at)::INT AS year, month(purchased_at)::INT AS month,
       sum(payment_value)::DECIMAL(28, 2) AS total_revenue
FROM loaded_orders JOIN distinct_payments USING (order_id)
GROUP BY ALL
ORDER BY year, month
