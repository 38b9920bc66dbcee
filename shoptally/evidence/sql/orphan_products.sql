SELECT 'productos_sin_categoria' AS problema, count(*) AS cantidad
FROM productos ANTI JOIN categorias ON categorias.id = categoria_id
