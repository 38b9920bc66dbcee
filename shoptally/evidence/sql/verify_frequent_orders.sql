WITH placed AS (
    SELECT usuario_id, count(*) OVER (PARTITION BY usuario_id) AS ordenes_count,
           id AS orden_id, status, created_at
    FROM ordenes
    WHERE status != 'cancelado' AND usuario_id IN (SELECT id FROM usuarios)
)
SELECT *
FROM placed
WHERE ordenes_count >= 3
QUALIFY rank() OVER (ORDER BY ordenes_count DESC, usuario_id) = 1
ORDER BY created_at NULLS LAST, orden_id
