WITH stretches AS (
    SELECT *, year(purchase_month) * 12 + month(purchase_month)
              - row_number() OVER (PARTITION BY customer_id ORDER BY purchase_month) AS stretch
    FROM (SELECT DISTINCT customer_id, purchase_month FROM loaded_orders)
)
SELECT customer_id, count(*)::INT AS month_count, strftime(min(purchase_month), '%Y-%m') AS first_month,
       strftime(max(purchase_month), '%Y-%m') AS last_month, (count(*) > 1)::INT AS repeat_flag,
       max(run)::INT AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, stretch) AS run FROM stretches)
GROUP BY customer_id
