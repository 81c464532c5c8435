SELECT purchase_month AS month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       sum(payment_value)::DECIMAL(28, 2) AS revenue,
       sum(payment_value)::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0)::DOUBLE
           AS revenue_share,
       sum(payment_installments)::DOUBLE / count(*) AS mean_installments
FROM purchases JOIN distinct_payments USING (order_id)
GROUP BY purchase_month, payment_type
