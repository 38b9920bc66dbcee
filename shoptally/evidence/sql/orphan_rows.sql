SELECT 'productos' AS tabla, id, 'categoria_id' AS columna, categoria_id AS valor
FROM productos WHERE categoria_id NOT IN (SELECT id FROM categorias)
UNION ALL
SELECT 'ordenes', id, 'usuario_id', usuario_id
FROM ordenes WHERE usuario_id NOT IN (SELECT id FROM usuarios)
UNION ALL
SELECT 'orden_detalles', id, 'orden_id', orden_id
FROM orden_detalles WHERE orden_id NOT IN (SELECT id FROM ordenes)
UNION ALL
SELECT 'orden_detalles', id, 'producto_id', producto_id
FROM orden_detalles WHERE producto_id NOT IN (SELECT id FROM productos)
