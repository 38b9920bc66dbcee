WITH tests AS (
    SELECT 'categorias' AS tabla, fila_id, lote_id,
           if('nombre' IN omitidas, true, nombre IS NULL) AS nombre
    FROM carga_categorias
    UNION ALL BY NAME
    SELECT 'usuarios' AS tabla, fila_id, lote_id,
           if('email' IN omitidas, true, email IS NULL) AS email,
           if('nombre' IN omitidas, true, nombre IS NULL) AS nombre,
           if('password_hash' IN omitidas, true, password_hash IS NULL) AS password_hash
    FROM carga_usuarios
    UNION ALL BY NAME
    SELECT 'productos' AS tabla, fila_id, lote_id,
           if('codigo' IN omitidas, true, codigo IS NULL) AS codigo,
           if('nombre' IN omitidas, true, nombre IS NULL) AS nombre,
           if('precio' IN omitidas, true, precio IS NULL) AS precio,
           if('stock' IN omitidas, false, stock IS NULL) AS stock,
           if('categoria_id' IN omitidas, true, categoria_id IS NULL) AS categoria_id
    FROM carga_productos
    UNION ALL BY NAME
    SELECT 'ordenes' AS tabla, fila_id, lote_id,
           if('usuario_id' IN omitidas, true, usuario_id IS NULL) AS usuario_id,
           if('total' IN omitidas, false, total IS NULL) AS total,
           if('status' IN omitidas, false, status IS NULL) AS status
    FROM carga_ordenes
    UNION ALL BY NAME
    SELECT 'orden_detalles' AS tabla, fila_id, lote_id,
           if('orden_id' IN omitidas, true, orden_id IS NULL) AS orden_id,
           if('producto_id' IN omitidas, true, producto_id IS NULL) AS producto_id,
           if('cantidad' IN omitidas, true, cantidad IS NULL) AS cantidad,
           if('precio_unitario' IN omitidas, true, precio_unitario IS NULL) AS precio_unitario
    FROM carga_detalles
)
SELECT tabla, fila_id, columna, lote_id
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (tabla, fila_id, lote_id)) INTO NAME columna VALUE fails)
WHERE fails
