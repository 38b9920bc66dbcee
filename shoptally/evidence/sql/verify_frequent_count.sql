SELECT count(*) AS filas
FROM usuarios
WHERE (SELECT count(*) FROM ordenes WHERE usuario_id = usuarios.id AND status != 'cancelado') >= 3
