SELECT request.orden_id, ordenes.id IS NOT NULL AS borrada, count(subtotal) AS lineas_borradas,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS importe_borrado
FROM (SELECT DISTINCT orden_id FROM bajas WHERE orden_id IS NOT NULL) AS request
LEFT JOIN ordenes ON ordenes.id = request.orden_id
LEFT JOIN orden_detalles ON orden_detalles.orden_id = ordenes.id
GROUP BY ALL
