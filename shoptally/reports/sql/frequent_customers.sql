WITH placed AS (
    SELECT usuario_id, count(*) FILTER (status != 'cancelado') AS ordenes_count
    FROM ordenes
    GROUP BY ALL
)
SELECT usuario_id, nombre AS usuario_nombre, email, ordenes_count
FROM placed JOIN usuarios ON id = usuario_id
WHERE ordenes_count >= 3
ORDER BY ordenes_count DESC, usuario_id
