WITH contents AS (
    SELECT orden_id AS id, count(*) AS n, sum(subtotal) AS amount
    FROM orden_detalles
    GROUP BY orden_id
)
SELECT id AS orden_id,
       CASE WHEN total IS NULL THEN 'sin_orden'
            WHEN n IS NULL THEN 'sin_detalles'
            ELSE 'descuadre' END AS problema,
       total, coalesce(n, 0) AS lineas, coalesce(amount, 0)::DECIMAL(22, 2) AS suma_detalle
FROM ordenes FULL JOIN contents USING (id)
WHERE total IS DISTINCT FROM amount
