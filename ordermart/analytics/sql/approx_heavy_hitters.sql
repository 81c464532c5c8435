SELECT kind, id, count(*) AS row_estimate
FROM (SELECT unnest(['product', 'seller']) AS kind, unnest([product_id, seller_id]) AS id FROM feed_order_items)
GROUP BY kind, id
HAVING row_estimate * 100 >= (SELECT count(*) FROM feed_order_items)
