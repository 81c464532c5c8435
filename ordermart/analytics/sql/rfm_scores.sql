WITH standing AS (
    SELECT customer_id, ((SELECT max(purchase_day) FROM purchases) - max(purchase_day))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS monetary
    FROM purchases GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM standing
