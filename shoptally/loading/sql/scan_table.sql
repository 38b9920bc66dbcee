SELECT * FROM productos
