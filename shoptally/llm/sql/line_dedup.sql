WITH lines AS (
    SELECT doc_id, place, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY t(line, place)
), shared AS (
    SELECT key, max(doc_id) AS keeper
    FROM lines
    WHERE length(key) >= 40
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (doc_id = coalesce(keeper, doc_id)), ''
       )) AS kept_sha256
FROM lines LEFT JOIN shared USING (key)
GROUP BY doc_id
