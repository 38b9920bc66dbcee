SELECT id, email, nombre, activo
FROM usuarios
ORDER BY id
LIMIT 5
