SELECT orden_detalles.id AS detalle_id, orden_id, producto_id, cantidad, subtotal,
       usuario_id, status, ordenes.created_at::DATE AS dia, usuarios.nombre AS cliente,
       productos.nombre AS producto, categoria_id, categorias.nombre AS categoria
FROM orden_detalles
LEFT JOIN ordenes ON ordenes.id = orden_id
LEFT JOIN usuarios ON usuarios.id = usuario_id
LEFT JOIN productos ON productos.id = producto_id
LEFT JOIN categorias ON categorias.id = categoria_id
