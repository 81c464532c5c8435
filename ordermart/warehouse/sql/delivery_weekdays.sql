SELECT (dayofweek(purchased_at) + 1)::INT AS purchase_weekday, (dayofweek(delivered_at) + 1)::INT AS delivery_weekday,
       count(*) AS order_count,
       (((2 * count(*)::HUGEINT * 10000000000000) // sum(count(*)) OVER (PARTITION BY purchase_weekday) + 1) // 2)
           ::DECIMAL(23, 0) * 0.0000000000001 AS order_share
FROM purchases
GROUP BY purchase_weekday, delivery_weekday
