SELECT file_name, line_no, fields[1] AS review_id, fields[2] AS order_id, try_cast(fields[3] AS INT) AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message, fields[6] AS review_creation_date,
       fields[7] AS review_answer_timestamp
FROM split_lines
WHERE feed = 'feed_reviews' AND line_no > 1 AND len(fields) = 7 AND regexp_full_match(fields[3], '-?\d{1,9}')
