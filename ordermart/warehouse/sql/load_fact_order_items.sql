SELECT order_id, order_item_id, product_id, seller_id, strftime(ship_by, '%Y%m%d')::INT AS shipping_date_key,
       price, freight_value
FROM loaded_items
