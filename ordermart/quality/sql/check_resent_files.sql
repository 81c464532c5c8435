SELECT file_name, feed, count(*) AS line_count,
       min(file_name) OVER (PARTITION BY feed, list(line_text ORDER BY line_no)) AS original
FROM landing_lines
GROUP BY file_name, feed
QUALIFY file_name > original
