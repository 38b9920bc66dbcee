WITH incoming AS (
    SELECT fila_id, lote_id, if('id' IN omitidas, NULL, id) AS id FROM carga_ordenes
), highest AS (
    SELECT coalesce(max(id), 0) FROM (SELECT id FROM ordenes UNION ALL SELECT id FROM incoming)
)
SELECT fila_id, lote_id, coalesce(id, (FROM highest) + row_number() OVER arrival) AS id
FROM incoming
WINDOW arrival AS (PARTITION BY id IS NULL ORDER BY lote_id, fila_id)
