WITH revenue AS (
    SELECT categoria_id, sum(subtotal)::DECIMAL(22, 2) AS total_ventas
    FROM orden_detalles JOIN productos ON productos.id = producto_id
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status IN ('pagado', 'enviado', 'entregado'))
    GROUP BY ALL
)
SELECT categoria_id, nombre AS categoria_nombre, total_ventas
FROM revenue JOIN categorias ON id = categoria_id
ORDER BY total_ventas DESC, categoria_id
LIMIT 7
