WITH versions AS (
    SELECT * FROM ordenes
    UNION ALL BY NAME
    SELECT orden_id AS id, * EXCLUDE (orden_id) FROM orden_cambios
)
SELECT id, usuario_id, total, status, created_at, updated_at
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, cambio_id DESC NULLS FIRST
)
