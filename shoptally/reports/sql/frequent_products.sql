SELECT producto_id, nombre AS producto_nombre, count(*) AS ventas
FROM orden_detalles JOIN productos ON productos.id = producto_id
GROUP BY ALL
HAVING ventas > 35
