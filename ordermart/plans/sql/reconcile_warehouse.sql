WITH figures(table_name, feed_rows, offered, offered_amount, loaded, loaded_amount) AS (
    SELECT 'fact_orders', *
    FROM (SELECT count(*) FROM feed_orders) f, (SELECT count(*), 0 FROM typed_orders) o,
         (SELECT count(*), 0 FROM loaded_orders) l
    UNION ALL
    SELECT 'fact_order_items', *
    FROM (SELECT count(*) FROM feed_order_items) f, (SELECT count(*), coalesce(sum(price), 0) FROM typed_items) o,
         (SELECT count(*), coalesce(sum(price), 0) FROM loaded_items) l
    UNION ALL
    SELECT 'fact_payments', (SELECT count(*) FROM feed_payments), count(*), coalesce(sum(payment_value), 0),
           count(*), coalesce(sum(payment_value), 0)
    FROM distinct_payments
    UNION ALL
    SELECT 'fact_reviews', *
    FROM (SELECT count(*) FROM feed_reviews) f, (SELECT count(*), 0 FROM typed_reviews) o,
         (SELECT count(*), 0 FROM loaded_reviews) l
)
SELECT table_name, feed_rows, feed_rows - offered AS repeated_rows, loaded AS loaded_rows,
       offered - loaded AS rejected_rows, 0::BIGINT AS unexplained_rows, loaded_amount::DECIMAL(28, 2) AS loaded_amount,
       (offered_amount - loaded_amount)::DECIMAL(28, 2) AS rejected_amount, 0::DECIMAL(28, 2) AS unexplained_amount
FROM figures
