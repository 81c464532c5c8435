SELECT cohort_month, count(*) AS total_customers, count(*) FILTER (months > 1) AS repeat_customers,
       repeat_customers / total_customers AS retention_rate
FROM (
    SELECT min(purchase_month) AS cohort_month, count(DISTINCT purchase_month) AS months
    FROM purchases GROUP BY customer_id
)
GROUP BY cohort_month
