SELECT order_id, purchased_at + INTERVAL 3 DAY AS approve_by, purchased_at + INTERVAL 8 DAY AS carrier_by,
       CASE WHEN order_status = 'delivered' THEN purchased_at + INTERVAL 15 DAY END AS deliver_by,
       purchased_at + INTERVAL 43 DAY AS review_by, purchased_at + INTERVAL 53 DAY AS answer_by
FROM purchases
