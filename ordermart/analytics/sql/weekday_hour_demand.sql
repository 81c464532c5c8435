SELECT isodow(purchased_at)::INT AS day_of_week, hour(purchased_at)::INT AS hour, count(*) AS order_count,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue, count(*) / (SELECT count(*) FROM purchases) AS order_share
FROM purchases
GROUP BY 1, 2
