SELECT customer_id, NOT bool_or(purchase_day BETWEEN '2024-07-01' AND '2024-12-31') AS churned
FROM purchases
GROUP BY customer_id
HAVING min(purchase_day) < '2024-07-01'
