WITH versions AS (
    SELECT * FROM ordenes
    UNION ALL BY NAME
    SELECT orden_id AS id, * EXCLUDE (orden_id) FROM orden_cambios
), merged AS (
    SELECT *
    FROM versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, cambio_id DESC NULLS FIRST
    )
)
SELECT created_at::DATE AS dia, status, count(*) AS ordenes,
       sum(total)::DECIMAL(22, 2) AS monto_total
FROM merged
GROUP BY ALL
