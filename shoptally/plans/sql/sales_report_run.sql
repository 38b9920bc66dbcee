WITH best AS (
    SELECT producto_id, sum(subtotal)::DECIMAL(22, 2) AS revenue
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
      AND producto_id IN (SELECT id FROM productos)
    GROUP BY ALL
), habits AS (
    SELECT usuarios.id, count(ordenes.id) AS placed,
           count(*) FILTER (status != 'cancelado') AS kept,
           count(*) FILTER (ordenes.created_at >= '2025-10-23') AS recent
    FROM usuarios LEFT JOIN ordenes ON usuario_id = usuarios.id
    GROUP BY ALL
)
SELECT (SELECT least(count(*), 5) FROM best) AS filas_top,
       (SELECT first(producto_id ORDER BY revenue DESC, producto_id) FROM best) AS producto_id,
       (SELECT max(revenue) FROM best) AS total_ventas,
       (SELECT max(revenue) FROM best) AS recompute_total,
       count(*) FILTER (kept >= 3) AS filas_frecuentes,
       first(id ORDER BY kept DESC, id) FILTER (kept >= 3) AS frecuente_id,
       max(kept) FILTER (kept >= 3) AS ordenes_count,
       count(*) FILTER (recent = 0) AS filas_inactivos,
       min(id) FILTER (recent = 0) AS inactivo_id,
       arg_min(recent, id) FILTER (recent = 0) AS ordenes_en_90_dias,
       arg_min(placed, id) FILTER (recent = 0) AS ordenes_total
FROM habits
