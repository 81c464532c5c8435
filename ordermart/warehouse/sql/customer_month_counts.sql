SELECT customer_id, count(DISTINCT purchase_month) AS month_count FROM loaded_orders GROUP BY customer_id
