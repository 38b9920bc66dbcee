SELECT usuario_id, sum(total)::DECIMAL(22, 2) AS suma_tabla_ordenes,
       'Debe coincidir con reporte' AS validacion
FROM ordenes
WHERE status != 'cancelado'
GROUP BY ALL
