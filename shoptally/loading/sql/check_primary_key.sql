WITH incoming (tabla, fila_id, omitidas, id, held) AS (
    SELECT 'categorias', fila_id, omitidas, id, id IN (SELECT id FROM categorias)
    FROM carga_categorias
    UNION ALL
    SELECT 'usuarios', fila_id, omitidas, id, id IN (SELECT id FROM usuarios) FROM carga_usuarios
    UNION ALL
    SELECT 'productos', fila_id, omitidas, id, id IN (SELECT id FROM productos) FROM carga_productos
    UNION ALL
    SELECT 'ordenes', fila_id, omitidas, id, id IN (SELECT id FROM ordenes) FROM carga_ordenes
    UNION ALL
    SELECT 'orden_detalles', fila_id, omitidas, id, id IN (SELECT id FROM orden_detalles)
    FROM carga_detalles
)
SELECT tabla, fila_id, id,
       CASE WHEN id IS NULL THEN 'nulo'
            WHEN held THEN 'existente'
            WHEN count(*) OVER (PARTITION BY tabla, id) > 1 THEN 'repetido' END AS motivo
FROM incoming
WHERE ('id' IN omitidas) IS NOT TRUE
QUALIFY motivo IS NOT NULL
