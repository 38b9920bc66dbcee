WITH entries (indice, valor, id) AS (
    SELECT 'ordenes_status', status, id FROM ordenes
    UNION ALL SELECT 'ordenes_usuario_id', usuario_id::VARCHAR, id FROM ordenes
    UNION ALL SELECT 'productos_categoria_id', categoria_id::VARCHAR, id FROM productos
)
SELECT indice, valor, count(*) AS filas, min(id) AS min_id, max(id) AS max_id
FROM entries
GROUP BY ALL
