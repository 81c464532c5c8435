WITH measures AS (
    SELECT customer_id, (SELECT max(purchase_day) FROM purchases) - max(purchase_day) AS r, ln(count(*)) AS f,
           ln(1 + greatest(sum(paid), 0)) AS m
    FROM purchases GROUP BY customer_id
)
SELECT customer_id,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS recency_z,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS frequency_z,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS monetary_z
FROM measures
