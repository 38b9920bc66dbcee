SELECT usuario_id, nombre AS usuario_nombre, count(*) AS ordenes_count
FROM ordenes JOIN usuarios ON usuarios.id = usuario_id
GROUP BY ALL
ORDER BY ordenes_count DESC, usuario_id
LIMIT 5
