SELECT 'ordenes_sin_usuario' AS problema, count(*) AS cantidad
FROM ordenes ANTI JOIN usuarios ON usuarios.id = usuario_id
