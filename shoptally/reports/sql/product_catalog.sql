SELECT codigo, nombre AS producto, categoria, precio, stock
FROM productos
JOIN (SELECT id AS categoria_id, nombre AS categoria FROM categorias) USING (categoria_id)
ORDER BY categoria, producto, id
LIMIT 10
