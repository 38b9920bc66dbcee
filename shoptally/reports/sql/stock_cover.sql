WITH sold AS (
    SELECT producto_id AS id, sum(cantidad)::BIGINT AS units
    FROM orden_detalles JOIN ordenes ON ordenes.id = orden_id
    WHERE status != 'cancelado' AND created_at >= '2025-10-23' AND created_at < '2026-01-21'
    GROUP BY producto_id
)
SELECT id AS producto_id, codigo, stock, coalesce(units, 0) AS unidades_90_dias,
       CASE WHEN units > 0 THEN stock::DOUBLE * 90 / units END AS dias_cobertura
FROM productos LEFT JOIN sold USING (id)
