SELECT DISTINCT customer_id, strftime(purchased_at, '%Y-%m') AS year_month FROM loaded_orders
