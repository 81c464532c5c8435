WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(sales) OVER best_first AS so_far,
           sum(sales) OVER () AS total
    FROM (SELECT product_id, sum(price)::DECIMAL(28, 2) AS sales FROM typed_items GROUP BY product_id HAVING sales > 0)
    WINDOW best_first AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - sales < total * 0.80 THEN 'A' WHEN so_far - sales < total * 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
