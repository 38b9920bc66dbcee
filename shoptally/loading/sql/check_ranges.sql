WITH numbers (tabla, fila_id, omitidas, columna, valor, lowest) AS (
    SELECT 'productos', fila_id, omitidas, 'precio', round(precio, 2), 0 FROM carga_productos
    UNION ALL SELECT 'productos', fila_id, omitidas, 'stock', stock, 0 FROM carga_productos
    UNION ALL SELECT 'ordenes', fila_id, omitidas, 'total', round(total, 2), 0 FROM carga_ordenes
    UNION ALL
    SELECT 'orden_detalles', fila_id, omitidas, 'cantidad', cantidad, 1 FROM carga_detalles
    UNION ALL
    SELECT 'orden_detalles', fila_id, omitidas, 'precio_unitario', round(precio_unitario, 2), 0
    FROM carga_detalles
)
SELECT tabla, fila_id, columna, valor::DECIMAL(22, 2) AS valor
FROM numbers
WHERE valor < lowest AND (columna IN omitidas) IS NOT TRUE
