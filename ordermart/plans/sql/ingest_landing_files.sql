-- One letter per field: i id, s text, t time, n integer, m money; in upper case if it may be empty.
WITH layouts(feed, kinds) AS (
    VALUES ('feed_orders', 'iisttTTt'), ('feed_order_items', 'iniitmm'), ('feed_payments', 'insnm'),
           ('feed_reviews', 'iinSStt')
),
cells AS (
    SELECT file_name, line_no, unnest(fields) AS value, unnest(string_split(kinds, '')) AS kind
    FROM split_lines JOIN layouts USING (feed) WHERE len(fields) = length(kinds)
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN bool_or(value IS NULL AND kind = lower(kind)) THEN 'missing_value'
                WHEN bool_or(kind = 'n' AND NOT regexp_full_match(value, '-?\d{1,9}')
                             OR kind = 'm' AND NOT regexp_full_match(value, '-?\d{1,16}(\.\d\d?)?')) THEN 'bad_number'
                WHEN bool_or(kind = 'i' AND length(value) > 32) THEN 'long_id'
                WHEN bool_or(lower(kind) = 't' AND value IS NOT NULL AND NOT (
                    regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND coalesce(year(try_strptime(value, '%Y-%m-%d %H:%M:%S')), 0) >= 1)) THEN 'bad_time'
                ELSE 'accepted' END AS verdict
    FROM cells GROUP BY file_name, line_no
)
SELECT file_name,
       CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'blank' ELSE coalesce(verdict, 'malformed') END
           AS outcome,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM landing_lines LEFT JOIN judged USING (file_name, line_no)
GROUP BY file_name, outcome
