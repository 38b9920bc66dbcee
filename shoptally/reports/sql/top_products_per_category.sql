WITH revenue AS (
    SELECT categoria_id, producto_id, nombre, sum(subtotal)::DECIMAL(22, 2) AS total_ventas
    FROM orden_detalles JOIN productos ON productos.id = producto_id
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
      AND categoria_id IN (SELECT id FROM categorias)
    GROUP BY ALL
)
SELECT categoria_id,
       (row_number() OVER (category ORDER BY total_ventas DESC, producto_id))::INT AS posicion,
       producto_id,
       nombre AS producto_nombre,
       total_ventas,
       total_ventas::DOUBLE / nullif(sum(total_ventas) OVER category, 0)::DOUBLE AS participacion
FROM revenue
WINDOW category AS (PARTITION BY categoria_id)
QUALIFY posicion <= 5
