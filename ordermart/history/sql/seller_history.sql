WITH exports AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS export_no
    FROM (SELECT DISTINCT snapshot_date FROM seller_snapshots)
),
sightings AS (
    SELECT DISTINCT ON (seller_id, snapshot_date) seller_id, seller_zip_code_prefix AS zip_code_prefix,
           seller_city AS city, seller_state AS state, snapshot_date, export_no
    FROM seller_snapshots JOIN exports USING (snapshot_date)
    ORDER BY zip_code_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST
),
runs AS (
    SELECT seller_id, zip_code_prefix, city, state, min(snapshot_date) AS valid_from, max(export_no) + 1 AS next_no
    FROM (
        SELECT *, export_no - row_number()
                      OVER (PARTITION BY seller_id, zip_code_prefix, city, state ORDER BY export_no) AS run
        FROM sightings
    )
    GROUP BY seller_id, zip_code_prefix, city, state, run
)
SELECT r.seller_id, row_number() OVER (PARTITION BY r.seller_id ORDER BY valid_from)::INT AS version,
       r.zip_code_prefix, r.city, r.state, valid_from, e.snapshot_date AS valid_to,
       CASE WHEN s.seller_id IS NOT NULL THEN 'changed' WHEN e.export_no IS NOT NULL THEN 'removed' END AS ended_by
FROM runs r
LEFT JOIN exports e ON e.export_no = r.next_no
LEFT JOIN sightings s ON s.seller_id = r.seller_id AND s.export_no = r.next_no
