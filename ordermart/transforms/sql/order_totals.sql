SELECT order_id, sum(price)::DECIMAL(28, 2) AS price, sum(freight_value)::DECIMAL(28, 2) AS freight_value,
       (sum(price) + sum(freight_value))::DECIMAL(28, 2) AS total_value
FROM typed_items
GROUP BY order_id
