SELECT least(count(DISTINCT producto_id), 5) AS filas
FROM orden_detalles
WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
  AND producto_id IN (SELECT id FROM productos)
