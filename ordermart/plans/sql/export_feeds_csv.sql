SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
       nullif(review_comment_title, '') AS review_comment_title,
       nullif(review_comment_message, '') AS review_comment_message,
       nullif(review_creation_date, '') AS review_creation_date,
       nullif(review_answer_timestamp, '') AS review_answer_timestamp
FROM feed_reviews
