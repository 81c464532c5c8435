SELECT order_id, customer_id, order_status,
       strftime(purchased_at, '%Y%m%d')::INT AS order_date_key,
       strftime(approved_at, '%Y%m%d')::INT AS approved_date_key,
       strftime(carrier_at, '%Y%m%d')::INT AS delivered_carrier_date_key,
       strftime(delivered_at, '%Y%m%d')::INT AS delivered_customer_date_key,
       strftime(estimated_at, '%Y%m%d')::INT AS estimated_delivery_date_key
FROM loaded_orders
