SELECT ordenes.id AS orden_id, total,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS suma_detalle,
       (total - suma_detalle)::DECIMAL(22, 2) AS diferencia,
       total = suma_detalle AS cuadra
FROM ordenes LEFT JOIN orden_detalles ON orden_detalles.orden_id = ordenes.id
GROUP BY ordenes.id, total
