WITH durations AS (
    SELECT (coalesce(visits[2], (SELECT max(purchase_day) FROM purchases)) - visits[1])::INT AS days,
           len(visits) > 1 AS came_back
    FROM (SELECT list_sort(list(DISTINCT purchase_day)) AS visits FROM purchases GROUP BY customer_id)
),
life_table AS (
    SELECT days, sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS repurchased, count(*) FILTER (NOT came_back) AS censored
    FROM durations GROUP BY days
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY days) AS survival FROM life_table
