WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, i, word, CASE WHEN i + 12 <= size THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
owners AS (SELECT phrase, min(doc_id) AS owner FROM windows GROUP BY phrase),
judged AS (
    SELECT doc_id, i, word,
           bool_or(owner < doc_id) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) IS TRUE AS removed
    FROM windows LEFT JOIN owners USING (phrase)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
