WITH landed AS (
    SELECT DISTINCT fields[1], try_cast(fields[2] AS INT), fields[3] AS payment_type, try_cast(fields[4] AS INT),
           try_cast(fields[5] AS DECIMAL(18, 2)) AS payment_value
    FROM split_lines
    WHERE feed = 'feed_payments' AND line_no > 1 AND len(fields) = 5 AND length(fields[1]) <= 32
      AND regexp_full_match(fields[2], '-?\d{1,9}') AND fields[3] IS NOT NULL
      AND regexp_full_match(fields[4], '-?\d{1,9}') AND regexp_full_match(fields[5], '-?\d{1,16}(\.\d\d?)?')
)
SELECT payment_type, count(*) AS payment_count, sum(payment_value)::DECIMAL(28, 2) AS revenue
FROM landed
GROUP BY payment_type
