SELECT count(*) AS total_customers, count(*) FILTER (months > 1) AS repeat_customers,
       repeat_customers / nullif(total_customers, 0) AS retention_rate
FROM (SELECT count(DISTINCT purchase_month) AS months FROM loaded_orders GROUP BY customer_id)
