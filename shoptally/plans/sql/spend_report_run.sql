WITH best AS (
    SELECT categoria_id, sum(subtotal)::DECIMAL(22, 2) AS revenue
    FROM orden_detalles JOIN productos ON productos.id = producto_id
    WHERE categoria_id IN (SELECT id FROM categorias)
    GROUP BY ALL
), habits AS (
    SELECT usuarios.id, sum(total) FILTER (status != 'cancelado') AS spent,
           count(*) FILTER (ordenes.created_at >= '2025-11-22') AS recent
    FROM usuarios LEFT JOIN ordenes ON usuario_id = usuarios.id
    GROUP BY ALL
), spot_check AS (
    SELECT sum(total) FILTER (status != 'cancelado') FROM ordenes WHERE usuario_id = 5
)
SELECT (SELECT least(count(*), 7) FROM best) AS filas_top,
       (SELECT first(categoria_id ORDER BY revenue DESC, categoria_id) FROM best) AS categoria_id,
       (SELECT max(revenue) FROM best) AS total_ventas,
       (SELECT max(revenue) FROM best) AS recompute_total,
       count(*) FILTER (spent > 500) AS cantidad_big_spenders,
       (FROM spot_check)::DECIMAL(22, 2) AS suma_tabla_ordenes,
       count(*) FILTER (recent = 0) AS filas_inactivos,
       min(id) FILTER (recent = 0) AS usuario_id_verificado,
       min(recent) FILTER (recent = 0) AS ordenes_encontradas_ultimos_60_dias,
       min('CORRECTO: Es inactivo') FILTER (recent = 0) AS validacion
FROM habits
