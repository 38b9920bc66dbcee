WITH paid AS (
    SELECT categoria_id, date_trunc('month', ordenes.created_at)::DATE AS mes,
           subtotal, cantidad, orden_id, usuario_id
    FROM orden_detalles
    JOIN ordenes ON ordenes.id = orden_id
    JOIN productos ON productos.id = producto_id
    WHERE status IN ('pagado', 'enviado', 'entregado')
      AND categoria_id IN (SELECT id FROM categorias)
)
SELECT ['categoria_mes', 'categoria', 'mes', 'total'][grouping(categoria_id, mes) + 1] AS nivel,
       categoria_id,
       mes,
       sum(subtotal)::DECIMAL(22, 2) AS ventas,
       sum(cantidad)::BIGINT AS unidades,
       count(DISTINCT orden_id) AS ordenes,
       count(DISTINCT usuario_id) AS clientes
FROM paid
GROUP BY CUBE (categoria_id, mes)
HAVING count(*) > 0
