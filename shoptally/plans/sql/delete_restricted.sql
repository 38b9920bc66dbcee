WITH requests (tabla, id, referencias, present) AS (
    SELECT 'categorias', categoria_id,
           (SELECT count(*) FROM productos WHERE categoria_id = bajas.categoria_id),
           categoria_id IN (SELECT id FROM categorias)
    FROM bajas
    UNION
    SELECT 'usuarios', usuario_id,
           (SELECT count(*) FROM ordenes WHERE usuario_id = bajas.usuario_id),
           usuario_id IN (SELECT id FROM usuarios)
    FROM bajas
    UNION
    SELECT 'productos', producto_id,
           (SELECT count(*) FROM orden_detalles WHERE producto_id = bajas.producto_id),
           producto_id IN (SELECT id FROM productos)
    FROM bajas
)
SELECT tabla, id, referencias,
       CASE WHEN NOT present THEN 'no_existe'
            WHEN referencias > 0 THEN 'bloqueado'
            ELSE 'borrado' END AS resultado
FROM requests
WHERE id IS NOT NULL
