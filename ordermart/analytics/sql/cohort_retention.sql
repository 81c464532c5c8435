WITH cohorts AS (SELECT customer_id, min(purchase_month) AS cohort_month FROM purchases GROUP BY customer_id),
grid AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(purchase_month) FROM purchases))))
                  ::INT AS months_since
    FROM cohorts
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(a.customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM grid g
LEFT JOIN (SELECT DISTINCT customer_id, purchase_month FROM purchases) a
    ON a.customer_id = g.customer_id AND a.purchase_month = g.cohort_month + to_months(g.months_since)
GROUP BY cohort_month, months_since
