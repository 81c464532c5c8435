WITH cells AS (
    SELECT row_no, product_id, product_category_name AS category_name, unnest([1, 2, 3, 4]) AS slot,
           unnest([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) AS given
    FROM (SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM feed_products))
),
by_category AS (
    SELECT category_name, slot, list(given ORDER BY given)[(count(*) + 1) // 2] AS category_median
    FROM cells WHERE given > 0 GROUP BY category_name, slot
),
overall AS (
    SELECT slot, list(given ORDER BY given)[(count(*) + 1) // 2] AS overall_median
    FROM cells WHERE given > 0 GROUP BY slot
),
filled AS (
    SELECT *, if(given > 0, given, coalesce(category_median, overall_median)) AS value
    FROM cells LEFT JOIN by_category USING (category_name, slot) LEFT JOIN overall USING (slot)
)
SELECT product_id, category_name, min(value) FILTER (slot = 1) AS weight_g, min(value) FILTER (slot = 2) AS length_cm,
       min(value) FILTER (slot = 3) AS height_cm, min(value) FILTER (slot = 4) AS width_cm,
       count(value) FILTER (value IS DISTINCT FROM given)::INT AS imputed_count
FROM filled
GROUP BY row_no, product_id, category_name
