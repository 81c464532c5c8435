SELECT feed, column_name, rule, count(*) AS n, min(value) AS example
FROM (
    SELECT *, unnest(['required', 'width', 'time']) AS rule, unnest([is_missing, is_wide, is_bad_time]) AS broken
    FROM feed_values
)
WHERE broken
GROUP BY ALL
