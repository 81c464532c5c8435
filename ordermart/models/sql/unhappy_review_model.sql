SELECT review_id, order_id, review_score <= 2 AS is_low
FROM typed_reviews
WHERE review_score BETWEEN 1 AND 5 AND review_comment_message <> '' AND created_at >= '2024-07-01'
