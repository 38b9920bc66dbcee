WITH pointers (tabla, fila_id, omitidas, columna, valor) AS (
    SELECT 'productos', fila_id, omitidas, 'categoria_id', categoria_id FROM carga_productos
    UNION ALL SELECT 'ordenes', fila_id, omitidas, 'usuario_id', usuario_id FROM carga_ordenes
    UNION ALL SELECT 'orden_detalles', fila_id, omitidas, 'orden_id', orden_id FROM carga_detalles
    UNION ALL
    SELECT 'orden_detalles', fila_id, omitidas, 'producto_id', producto_id FROM carga_detalles
), parents (columna, valor) AS (
    SELECT 'categoria_id', id FROM categorias
    UNION SELECT 'categoria_id', if('id' IN omitidas, NULL, id) FROM carga_categorias
    UNION SELECT 'usuario_id', id FROM usuarios
    UNION SELECT 'usuario_id', if('id' IN omitidas, NULL, id) FROM carga_usuarios
    UNION SELECT 'orden_id', id FROM ordenes
    UNION SELECT 'orden_id', if('id' IN omitidas, NULL, id) FROM carga_ordenes
    UNION SELECT 'producto_id', id FROM productos
    UNION SELECT 'producto_id', if('id' IN omitidas, NULL, id) FROM carga_productos
)
SELECT tabla, fila_id, columna, valor
FROM pointers ANTI JOIN parents USING (columna, valor)
WHERE valor IS NOT NULL AND (columna IN omitidas) IS NOT TRUE
