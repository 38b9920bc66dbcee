WITH revenue AS (
    SELECT date_trunc('month', created_at)::DATE AS mes, producto_id,
           sum(subtotal)::DECIMAL(22, 2) AS total_ventas
    FROM orden_detalles JOIN ordenes ON ordenes.id = orden_id
    WHERE created_at IS NOT NULL AND status != 'cancelado'
    GROUP BY ALL
)
SELECT mes, (row_number() OVER ranking)::INT AS posicion, producto_id,
       nombre AS producto_nombre, total_ventas
FROM revenue JOIN productos ON id = producto_id
WINDOW ranking AS (PARTITION BY mes ORDER BY total_ventas DESC, producto_id)
QUALIFY posicion <= 5
