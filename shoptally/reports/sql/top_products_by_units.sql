WITH sold AS (
    SELECT producto_id, sum(cantidad)::BIGINT AS units, sum(subtotal)::DECIMAL(22, 2) AS revenue
    FROM orden_detalles
    GROUP BY ALL
)
SELECT nombre AS producto, units AS unidades_vendidas, revenue AS ingresos_totales
FROM sold JOIN productos ON id = producto_id
ORDER BY units DESC, id
LIMIT 5
