WITH sold AS (
    SELECT categoria_id, subtotal, status, status IN ('pagado', 'enviado', 'entregado') AS paid,
           status = 'cancelado' AS cancelled
    FROM orden_detalles
    JOIN productos ON productos.id = producto_id
    LEFT JOIN ordenes ON ordenes.id = orden_id
)
SELECT id AS categoria_id,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS ventas_todas,
       coalesce(sum(subtotal) FILTER (status IS NULL), 0)::DECIMAL(22, 2) AS ventas_sin_orden,
       coalesce(sum(subtotal) FILTER (cancelled), 0)::DECIMAL(22, 2) AS ventas_canceladas,
       coalesce(sum(subtotal) FILTER (NOT cancelled), 0)::DECIMAL(22, 2) AS ventas_validas,
       coalesce(sum(subtotal) FILTER (paid), 0)::DECIMAL(22, 2) AS ventas_pagadas
FROM categorias LEFT JOIN sold ON sold.categoria_id = id
GROUP BY id
