-- Raw lines split into fields, and every feed value with the rules for its column.
split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
               [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)]
           END AS fields
    FROM landing_lines
),
feed_columns AS (
    SELECT DISTINCT table_name AS feed, column_name FROM information_schema.columns WHERE table_name LIKE 'feed%'
),
feed_rows AS (
    SELECT 'feed_customers' AS feed, to_json(t) AS content FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_customers) t
    UNION ALL SELECT 'feed_sellers', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_sellers) t
    UNION ALL SELECT 'feed_products', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_products) t
    UNION ALL SELECT 'feed_translation', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_translation) t
    UNION ALL SELECT 'feed_orders', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_orders) t
    UNION ALL SELECT 'feed_order_items', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_order_items) t
    UNION ALL SELECT 'feed_payments', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_payments) t
    UNION ALL SELECT 'feed_reviews', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM feed_reviews) t
),
feed_values AS (
    SELECT feed, row_no, column_name, value,
           CASE WHEN regexp_matches(column_name, '(_length|_qty|_g|_cm|item_id|price|_value|ential|ments|_score)$')
                THEN value::DECIMAL(28, 2) ELSE length(value) END AS magnitude,
           value IS NULL AND NOT regexp_matches(column_name, 'zip|city|_state|delivered|comment')
               AND (feed <> 'feed_products' OR column_name = 'product_id') AS is_missing,
           length(value) > CASE
               WHEN column_name LIKE '%_id' THEN 32
               WHEN regexp_matches(column_name, 'zip|_state') THEN 10
               WHEN regexp_matches(column_name, 'city|category') THEN 100
               WHEN column_name = 'order_status' THEN 20
               WHEN regexp_matches(column_name, '(_timestamp|_at|_date|_type)$') THEN 50
               WHEN column_name = 'review_comment_title' THEN 200 END AS is_wide,
           regexp_matches(column_name, '(_timestamp|_at|_date)$') AND value IS NOT NULL
               AND value NOT IN (SELECT text FROM valid_times) AS is_bad_time
    FROM (
        SELECT feed, row_no, column_name, content ->> column_name AS value
        FROM (SELECT *, row_number() OVER () AS row_no FROM feed_rows), unnest(json_keys(content)) AS keys(column_name)
    )
)
