-- levenshtein counts bytes, so the letters of each pair are first replaced by one-byte stand-ins.
WITH spellings AS (
    SELECT customer_state AS state, lower(trim(customer_city, ' ')) AS spelling,
           count(DISTINCT customer_id) AS customers
    FROM feed_customers
    WHERE state IS NOT NULL AND spelling <> ''
    GROUP BY ALL
),
pairs AS (
    SELECT a.*, b.spelling AS best_spelling, b.customers AS their_customers,
           array_to_string(list_distinct(string_split(a.spelling || b.spelling, '')), '') AS letters
    FROM spellings a JOIN spellings b ON a.state = b.state AND b.customers > a.customers
)
SELECT DISTINCT ON (state, spelling) state, spelling, customers, best_spelling,
       levenshtein(translate(spelling, letters, bytes), translate(best_spelling, letters, bytes))::INT AS distance
FROM pairs, (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) AS codes(code))
WHERE distance <= 2
ORDER BY their_customers DESC, distance, best_spelling
