WITH revenue AS (
    SELECT producto_id, sum(subtotal)::DECIMAL(22, 2) AS total_ventas
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
    GROUP BY ALL
)
SELECT producto_id, nombre AS producto_nombre, total_ventas
FROM revenue JOIN productos ON id = producto_id
ORDER BY total_ventas DESC, producto_id
LIMIT 5
