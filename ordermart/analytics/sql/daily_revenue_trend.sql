WITH days AS (
    SELECT unnest(generate_series(min(purchase_day), max(purchase_day), INTERVAL 1 DAY))::DATE AS day FROM purchases
),
daily AS (
    SELECT day, count(order_id) AS order_count, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue
    FROM days LEFT JOIN purchases ON purchase_day = day GROUP BY day
),
summed AS (
    SELECT *, sum(revenue) OVER (ORDER BY day ROWS 27 PRECEDING)::DECIMAL(28, 2) AS revenue_28d,
           sum(revenue) OVER (PARTITION BY year(day) ORDER BY day)::DECIMAL(28, 2) AS revenue_ytd
    FROM daily
)
SELECT s.*, s.revenue_28d::DOUBLE / nullif(earlier.revenue_28d, 0)::DOUBLE - 1 AS growth
FROM summed s LEFT JOIN summed earlier ON earlier.day = s.day - 364
