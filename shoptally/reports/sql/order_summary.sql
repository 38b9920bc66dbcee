WITH contents AS (
    SELECT orden_id AS id, count(*) AS n, sum(cantidad)::BIGINT AS units
    FROM orden_detalles
    GROUP BY orden_id
)
SELECT ordenes.id AS orden_id, nombre AS cliente, email, total, status,
       coalesce(n, 0) AS productos_distintos, units AS items_totales
FROM ordenes LEFT JOIN contents USING (id) JOIN usuarios ON usuarios.id = usuario_id
ORDER BY orden_id
