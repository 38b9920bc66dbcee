SELECT *
FROM (
    VALUES ('categorias', (SELECT count(*) FROM categorias)),
           ('usuarios', (SELECT count(*) FROM usuarios)),
           ('productos', (SELECT count(*) FROM productos)),
           ('ordenes', (SELECT count(*) FROM ordenes)),
           ('orden_detalles', (SELECT count(*) FROM orden_detalles))
) AS counts (tabla, registros)
ORDER BY tabla
