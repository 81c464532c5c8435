WITH months AS (
    SELECT unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE AS month
    FROM purchases
),
standing AS (
    SELECT month, list_contains(active, month) AS now, list_min(active) = month AS is_new,
           list_contains(active, (month - INTERVAL 1 MONTH)::DATE) AS before
    FROM months, (SELECT list(DISTINCT purchase_month) AS active FROM purchases GROUP BY customer_id)
)
SELECT month, count(*) FILTER (now) AS active_customers, count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (now AND before) AS retained_customers,
       count(*) FILTER (now AND NOT before AND NOT is_new) AS returned_customers,
       count(*) FILTER (before AND NOT now) AS lapsed_customers,
       lapsed_customers / nullif(count(*) FILTER (before), 0) AS churn_rate
FROM standing
GROUP BY month
