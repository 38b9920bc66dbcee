WITH sold AS (
    SELECT * FROM productos WHERE id IN (SELECT producto_id FROM orden_detalles)
), buyers AS (
    SELECT * FROM usuarios WHERE id IN (SELECT usuario_id FROM ordenes)
), trials (prueba, filas, claves_distintas) AS (
    SELECT 'producto_por_id', count(*), count(DISTINCT id) FROM sold
    UNION ALL SELECT 'producto_por_nombre', count(*), count(DISTINCT nombre) FROM sold
    UNION ALL SELECT 'cliente_por_email', count(*), count(DISTINCT email) FROM buyers
    UNION ALL SELECT 'cliente_por_nombre', count(*), count(DISTINCT nombre) FROM buyers
    UNION ALL
    SELECT 'orden_por_usuario_y_hora', count(*), count(DISTINCT (usuario_id, created_at))
    FROM ordenes
    UNION ALL
    SELECT 'detalle_por_orden_y_producto', count(*), count(DISTINCT (orden_id, producto_id))
    FROM orden_detalles
)
SELECT *, filas = claves_distintas AS ok FROM trials
