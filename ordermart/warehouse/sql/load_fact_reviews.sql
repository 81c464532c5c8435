SELECT review_id, order_id, review_score, strftime(created_at, '%Y%m%d')::INT AS creation_date_key,
       strftime(answered_at, '%Y%m%d')::INT AS answer_date_key
FROM loaded_reviews
