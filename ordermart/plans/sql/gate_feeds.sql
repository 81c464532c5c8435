SELECT feed, count(DISTINCT row_no) AS row_count, count(DISTINCT row_no) FILTER (is_missing) AS null_rows,
       count(DISTINCT row_no) FILTER (is_wide) AS wide_rows,
       count(DISTINCT row_no) FILTER (is_bad_time) AS bad_time_rows,
       null_rows + wide_rows + bad_time_rows = 0 AS accepted, if(accepted, row_count, 0) AS staged_rows
FROM unnest(['feed_customers', 'feed_sellers', 'feed_products', 'feed_translation', 'feed_orders',
             'feed_order_items', 'feed_payments', 'feed_reviews']) AS feeds(feed)
LEFT JOIN feed_values USING (feed)
GROUP BY feed
