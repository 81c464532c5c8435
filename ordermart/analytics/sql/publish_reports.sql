WITH revenue AS (
    SELECT purchase_month, sum(paid) AS amount FROM loaded_orders JOIN order_payments USING (order_id) GROUP BY ALL
),
sales AS (SELECT product_category_name AS name, sum(price) AS amount FROM loaded_items GROUP BY ALL),
buyers AS (
    SELECT count(*) AS n, count(*) FILTER (months > 1) AS m
    FROM (SELECT count(DISTINCT purchase_month) AS months FROM loaded_orders GROUP BY customer_id)
)
SELECT 'monthly_revenue.csv' AS file_name, 1 AS line_no, 'month,payment_value' AS line_text
UNION ALL
SELECT 'monthly_revenue.csv', 1 + row_number() OVER (ORDER BY purchase_month)::INT, purchase_month || ',' || amount
FROM revenue
UNION ALL SELECT 'top_categories.csv', 1, 'product_category_name,price'
UNION ALL
SELECT 'top_categories.csv', 1 + row_number() OVER (ORDER BY amount DESC, name)::INT AS line_no,
       if(regexp_matches(name, '[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name) || ',' || amount
FROM sales QUALIFY line_no <= 6
UNION ALL
SELECT 'customer_retention.txt', unnest([1, 2, 3]),
       unnest(['Total customers: ' || n,
               'Repeat customers (purchased in >1 months): ' || m,
               'Retention rate: ' || (coalesce((20000 * m // nullif(n, 0) + 1) // 2, 0) * 0.01) || '%'])
FROM buyers
