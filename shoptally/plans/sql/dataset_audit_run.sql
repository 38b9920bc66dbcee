SELECT *
FROM (
    VALUES ('categorias', (SELECT count(*) FROM categorias)),
           ('usuarios', (SELECT count(*) FROM usuarios)),
           ('productos', (SELECT count(*) FROM productos)),
           ('ordenes', (SELECT count(*) FROM ordenes)),
           ('orden_detalles', (SELECT count(*) FROM orden_detalles)),
           ('ordenes_sin_usuario',
            (SELECT count(*) FROM ordenes ANTI JOIN usuarios ON usuarios.id = usuario_id)),
           ('productos_sin_categoria',
            (SELECT count(*) FROM productos ANTI JOIN categorias ON categorias.id = categoria_id)),
           ('productos_precio_cero', (SELECT count(*) FILTER (precio = 0) FROM productos)),
           ('productos_sin_stock', (SELECT count(*) FILTER (stock = 0) FROM productos))
) AS findings (concepto, cantidad)
