SELECT 'productos_precio_cero' AS caso, count(*) FILTER (precio = 0) AS cantidad FROM productos
