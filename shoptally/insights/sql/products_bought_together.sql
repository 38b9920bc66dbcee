WITH members AS (
    SELECT orden_id, producto_id, count(*) OVER (PARTITION BY producto_id) AS baskets
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
      AND producto_id IN (SELECT id FROM productos)
    GROUP BY orden_id, producto_id
)
SELECT a.producto_id AS producto_a, b.producto_id AS producto_b, count(*) AS ordenes_juntas,
       a.baskets AS ordenes_a, b.baskets AS ordenes_b,
       count(*) * (SELECT count(DISTINCT orden_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.orden_id = b.orden_id AND a.producto_id < b.producto_id
GROUP BY a.producto_id, b.producto_id, a.baskets, b.baskets
HAVING count(*) >= 3
