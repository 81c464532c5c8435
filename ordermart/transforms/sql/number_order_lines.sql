SELECT *, line_no <> order_item_id AS renumbered
FROM (
    SELECT order_id, order_item_id, product_id,
           row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)::INT AS line_no
    FROM typed_items
)
