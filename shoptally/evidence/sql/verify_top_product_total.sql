SELECT producto_id, sum(subtotal)::DECIMAL(22, 2) AS total_ventas, total_ventas AS recompute_total
FROM orden_detalles
WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
  AND producto_id IN (SELECT id FROM productos)
GROUP BY producto_id
ORDER BY total_ventas DESC, producto_id
LIMIT 1
