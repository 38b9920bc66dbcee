WITH RECURSIVE members AS (
    SELECT orden_id, producto_id, count(*) OVER (PARTITION BY producto_id) AS baskets
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status != 'cancelado')
      AND producto_id IN (SELECT id FROM productos)
    GROUP BY orden_id, producto_id
), links AS MATERIALIZED (
    SELECT a.producto_id AS one, b.producto_id AS other
    FROM members AS a JOIN members AS b USING (orden_id)
    GROUP BY one, other, a.baskets, b.baskets
    HAVING count(*) >= 3 AND 10 * count(*) >= a.baskets + b.baskets - count(*)
), reached (id, origin) AS (
    SELECT id, id FROM productos
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id WHERE origin < other
)
SELECT id AS producto_id, min(origin) AS familia_id,
       count(*) OVER (PARTITION BY min(origin)) AS tamano
FROM reached
GROUP BY id
