WITH texts (tabla, fila_id, omitidas, columna, given, limite) AS (
    SELECT 'categorias', fila_id, omitidas, 'nombre', nombre, 100 FROM carga_categorias
    UNION ALL SELECT 'usuarios', fila_id, omitidas, 'email', email, 255 FROM carga_usuarios
    UNION ALL SELECT 'usuarios', fila_id, omitidas, 'nombre', nombre, 100 FROM carga_usuarios
    UNION ALL
    SELECT 'usuarios', fila_id, omitidas, 'password_hash', password_hash, 255 FROM carga_usuarios
    UNION ALL SELECT 'productos', fila_id, omitidas, 'codigo', codigo, 50 FROM carga_productos
    UNION ALL SELECT 'productos', fila_id, omitidas, 'nombre', nombre, 200 FROM carga_productos
    UNION ALL SELECT 'ordenes', fila_id, omitidas, 'status', status, 20 FROM carga_ordenes
)
SELECT tabla, fila_id, columna, length(rtrim(given, ' '))::INT AS longitud, limite
FROM texts
WHERE longitud > limite AND (columna IN omitidas) IS NOT TRUE
