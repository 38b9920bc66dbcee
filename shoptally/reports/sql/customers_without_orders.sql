SELECT id AS usuario_id, nombre AS usuario_nombre, email
FROM usuarios
WHERE id NOT IN (SELECT usuario_id FROM ordenes)
