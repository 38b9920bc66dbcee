WITH matches (relacion, parent) AS (
    SELECT 'categorias_productos', categoria_id
    FROM productos JOIN categorias ON categorias.id = categoria_id
    UNION ALL
    SELECT 'usuarios_ordenes', usuario_id FROM ordenes JOIN usuarios ON usuarios.id = usuario_id
    UNION ALL
    SELECT 'ordenes_detalles', orden_id FROM orden_detalles JOIN ordenes ON ordenes.id = orden_id
    UNION ALL
    SELECT 'productos_detalles', producto_id
    FROM orden_detalles JOIN productos ON productos.id = producto_id
    UNION ALL
    SELECT unnest(
        ['categorias_productos', 'usuarios_ordenes', 'ordenes_detalles', 'productos_detalles']
    ), NULL
), parents AS (
    SELECT relacion, parent, count(parent) AS children FROM matches GROUP BY ALL
)
SELECT relacion, sum(children)::BIGINT AS filas, count(parent) AS entidades,
       max(children) AS max_hijos, filas > entidades AS inflado
FROM parents
GROUP BY relacion
