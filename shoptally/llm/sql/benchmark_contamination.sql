WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS held
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(held), 10) AS size FROM split WHERE doc_id IS NULL AND len(held) > 0
), ahead AS (
    SELECT doc_id, item_id, n_words, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT * EXCLUDE (held), generate_subscripts(held, 1) AS place, unnest(held) AS word
          FROM (SELECT *, len(held) AS n_words, row_number() OVER () AS row FROM split))
), windows AS (
    SELECT doc_id, item_id, size, place, array_to_string(words[:size], ' ') AS phrase
    FROM ahead JOIN sizes ON size <= len(words)
    WHERE doc_id IS NOT NULL OR size = least(n_words, 10)
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d JOIN windows b ON d.phrase = b.phrase AND b.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(held) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
