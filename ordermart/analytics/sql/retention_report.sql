SELECT count(*) AS total_customers, count(*) FILTER (months > 1) AS repeat_customers,
       (coalesce((20000 * repeat_customers // nullif(total_customers, 0) + 1) // 2, 0) * 0.01)::DECIMAL(28, 2)
           AS retention_pct
FROM (SELECT count(DISTINCT purchase_month) AS months FROM loaded_orders GROUP BY customer_id)
