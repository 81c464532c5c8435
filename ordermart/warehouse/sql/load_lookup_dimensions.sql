SELECT 'dim_category' AS dimension, product_category_name AS member, product_category_name_english AS member_en
FROM feed_translation
UNION SELECT 'dim_payment_type', payment_type, NULL FROM feed_payments
UNION SELECT 'dim_review_score', review_score::VARCHAR, NULL FROM feed_reviews
