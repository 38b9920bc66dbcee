WITH sold AS (
    SELECT producto_id, subtotal
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
), revenue AS (
    SELECT id AS producto_id, coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS total_ventas
    FROM productos LEFT JOIN sold ON sold.producto_id = id
    GROUP BY id
)
SELECT producto_id,
       total_ventas,
       row_number() OVER ranking AS posicion,
       (sum(total_ventas) OVER ranking)::DECIMAL(22, 2) AS acumulado,
       CASE WHEN (acumulado - total_ventas) * 100 < sum(total_ventas) OVER () * 80 THEN 'A'
            WHEN (acumulado - total_ventas) * 100 < sum(total_ventas) OVER () * 95 THEN 'B'
            ELSE 'C' END AS clase
FROM revenue
WINDOW ranking AS (ORDER BY total_ventas DESC, producto_id)
