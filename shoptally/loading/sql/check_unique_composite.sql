WITH incoming AS (
    SELECT orden_id, producto_id, count(*) AS filas_carga, min(fila_id) AS primera_fila
    FROM carga_detalles
    WHERE orden_id IS NOT NULL AND producto_id IS NOT NULL
      AND ('orden_id' IN omitidas OR 'producto_id' IN omitidas) IS NOT TRUE
    GROUP BY ALL
)
SELECT orden_id, producto_id, filas_carga, count(id) AS filas_guardadas, primera_fila
FROM incoming LEFT JOIN orden_detalles USING (orden_id, producto_id)
GROUP BY orden_id, producto_id, filas_carga, primera_fila
HAVING filas_carga + filas_guardadas > 1
