SELECT purchase_month AS month, category_name,
       row_number() OVER (PARTITION BY purchase_month, category_name ORDER BY sum(price) DESC, product_id)::INT
           AS position,
       product_id, count(*) AS units, sum(price)::DECIMAL(28, 2) AS sales
FROM typed_items JOIN purchases USING (order_id) JOIN product_categories USING (product_id)
GROUP BY purchase_month, category_name, product_id
QUALIFY position <= 3
