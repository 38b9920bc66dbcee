SELECT id, codigo, nombre, precio, stock
FROM productos
ORDER BY id
LIMIT 5
