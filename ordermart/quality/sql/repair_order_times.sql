WITH texts AS (
    SELECT order_id, unnest([1, 2, 3, 4, 5]) AS slot,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM typed_orders
),
attempts AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
                       THEN try_strptime(text, '%d/%m/%Y %H:%M:%S')
                   WHEN regexp_full_match(text, '(?s)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( .*)?')
                       THEN try_strptime(text[:19], '%Y-%m-%d %H:%M:%S') END AS attempt
    FROM texts
),
moments AS (SELECT *, CASE WHEN year(attempt) >= 1 THEN attempt END AS moment FROM attempts)
SELECT order_id, min(moment) FILTER (slot = 1) AS purchased_at, min(moment) FILTER (slot = 2) AS approved_at,
       min(moment) FILTER (slot = 3) AS carrier_at, min(moment) FILTER (slot = 4) AS delivered_at,
       min(moment) FILTER (slot = 5) AS estimated_at,
       count(moment) FILTER (text NOT IN (SELECT text FROM valid_times))::INT AS repaired_count,
       (count(text) - count(moment))::INT AS lost_count
FROM moments
GROUP BY order_id
