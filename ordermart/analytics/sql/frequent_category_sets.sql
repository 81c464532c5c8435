WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_name FROM feed_order_items JOIN product_categories USING (product_id)
),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
occurrences AS (
    SELECT order_id, [category_name] AS names FROM members
    UNION ALL
    SELECT order_id, list_append(names, category_name) AS grown
    FROM occurrences JOIN members USING (order_id), baskets
    WHERE category_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(10, (n + 999) // 1000)
)
SELECT array_to_string(names, ' + ') AS categories, len(names)::INT AS set_size, count(*) AS basket_count,
       count(*) / n AS support
FROM occurrences, baskets
WHERE len(names) > 1
GROUP BY names, n
