WITH sold AS (
    SELECT orden_detalles.id AS detalle_id, producto_id,
           (sum(subtotal) OVER (PARTITION BY producto_id))::DECIMAL(22, 2) AS total_ventas,
           orden_id, status, cantidad, subtotal
    FROM orden_detalles JOIN ordenes ON ordenes.id = orden_id
    WHERE status != 'cancelado' AND producto_id IN (SELECT id FROM productos)
)
SELECT * FROM sold QUALIFY dense_rank() OVER (ORDER BY total_ventas DESC, producto_id) <= 5
