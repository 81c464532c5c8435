WITH cleaned AS (
    SELECT customer_id,
           lpad(nullif(regexp_extract(customer_zip_code_prefix, '^ *([0-9]{1,5}) *$', 1), ''), 5, '0') AS zip,
           nullif(regexp_replace(strip_accents(lower(trim(customer_city, ' '))), ' +', ' ', 'g'), '') AS own_city,
           upper(nullif(regexp_extract(customer_state, '^ *([A-Za-z]{2}) *$', 1), '')) AS own_state
    FROM distinct_customers
),
cities AS (
    SELECT DISTINCT ON (zip) zip, own_city AS usual_city
    FROM cleaned WHERE own_city IS NOT NULL GROUP BY zip, own_city ORDER BY count(*) DESC, own_city
),
states AS (
    SELECT DISTINCT ON (zip) zip, own_state AS usual_state
    FROM cleaned WHERE own_state IS NOT NULL GROUP BY zip, own_state ORDER BY count(*) DESC, own_state
)
SELECT customer_id, zip AS zip_code_prefix, coalesce(own_city, usual_city) AS city,
       coalesce(own_state, usual_state) AS state,
       city IS DISTINCT FROM own_city OR state IS DISTINCT FROM own_state AS was_filled
FROM cleaned LEFT JOIN cities USING (zip) LEFT JOIN states USING (zip)
