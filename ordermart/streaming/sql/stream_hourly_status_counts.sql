SELECT date_trunc('hour', changed_at) AS hour_start, order_status,
       count(*) FILTER (received_at <= changed_at + INTERVAL 24 HOUR) AS on_time_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY ALL
