WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, i, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public' AND lead(word, 2) OVER onwards = 'license' THEN 'gpl'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS i FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_words, count(label) AS n_base,
       min(i) FILTER (label IS NOT NULL) AS first_word, max(i) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id)
GROUP BY doc_id
