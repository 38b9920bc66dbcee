SELECT count(*) AS filas
FROM usuarios
WHERE id NOT IN (SELECT usuario_id FROM ordenes WHERE created_at >= '2025-10-23')
