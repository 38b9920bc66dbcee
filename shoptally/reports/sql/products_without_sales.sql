SELECT id AS producto_id, codigo, nombre AS producto_nombre
FROM productos
WHERE id NOT IN (SELECT producto_id FROM orden_detalles)
