WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM feed_order_items),
links AS (
    SELECT a.product_id AS giver, b.product_id AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
nodes AS (SELECT giver AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY giver),
scores AS (
    SELECT 0 AS step, product_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, taker, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * share)
    FROM scores JOIN links ON giver = product_id
    WHERE step < 10
    GROUP BY step, taker, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 10
