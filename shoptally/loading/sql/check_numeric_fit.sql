WITH lines AS (
    SELECT fila_id, lote_id,
           if('cantidad' IN omitidas, NULL, cantidad)::DECIMAL(20, 0) AS units,
           if('precio_unitario' IN omitidas, NULL, round(precio_unitario, 2)) AS price
    FROM carga_detalles
), tests AS (
    SELECT 'productos' AS tabla, fila_id, lote_id,
           if('precio' IN omitidas, false, abs(round(precio, 2)) >= 100000000) AS precio,
           if('stock' IN omitidas, false, stock NOT BETWEEN -2147483648 AND 2147483647) AS stock
    FROM carga_productos
    UNION ALL BY NAME
    SELECT 'ordenes' AS tabla, fila_id, lote_id,
           if('total' IN omitidas, false, abs(round(total, 2)) >= 10000000000) AS total
    FROM carga_ordenes
    UNION ALL BY NAME
    SELECT 'orden_detalles' AS tabla, fila_id, lote_id,
           units NOT BETWEEN -2147483648 AND 2147483647 AS cantidad,
           abs(price) >= 100000000 AS precio_unitario,
           abs(units * price) >= 10000000000 AS subtotal
    FROM lines
)
SELECT tabla, fila_id, columna, lote_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (tabla, fila_id, lote_id)) INTO NAME columna VALUE fails)
WHERE fails
