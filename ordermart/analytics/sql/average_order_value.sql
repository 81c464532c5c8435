SELECT purchase_month AS month, count(*) AS order_count, sum(paid)::DECIMAL(28, 2) AS revenue,
       ((sign(sum(paid)) * ((abs(sum(paid) * 200)::HUGEINT // count(*) + 1) // 2))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(28, 2) AS average_value,
       list(paid ORDER BY paid)[(count(*) + 1) // 2]::DECIMAL(28, 2) AS median_value
FROM purchases
WHERE paid IS NOT NULL
GROUP BY purchase_month
