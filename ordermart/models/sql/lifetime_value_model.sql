SELECT customer_id,
       coalesce(sum(paid) FILTER (purchase_day BETWEEN '2024-07-01' AND '2024-12-31'), 0)::DECIMAL(28, 2)
           AS actual_value
FROM purchases
GROUP BY customer_id
HAVING min(purchase_day) < '2024-07-01'
