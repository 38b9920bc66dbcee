SELECT 'productos_sin_stock' AS caso, count(*) FILTER (stock = 0) AS cantidad FROM productos
