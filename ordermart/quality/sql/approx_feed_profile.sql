SELECT feed, column_name, count(row_no) AS row_count, count(row_no) - count(value) AS null_count,
       min(magnitude)::DECIMAL(18, 2) AS low, max(magnitude)::DECIMAL(18, 2) AS high
FROM feed_columns LEFT JOIN feed_values USING (feed, column_name)
GROUP BY feed, column_name
