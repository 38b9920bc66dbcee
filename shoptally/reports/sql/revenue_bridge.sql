WITH sold AS (
    SELECT p.categoria_id, p.id,
           sum(if(year(o.created_at) = 2024, cantidad, 0)) AS q0,
           sum(if(year(o.created_at) = 2024, subtotal, 0)) AS v0,
           sum(if(year(o.created_at) = 2025, cantidad, 0)) AS q1,
           sum(if(year(o.created_at) = 2025, subtotal, 0)) AS v1
    FROM orden_detalles d
    JOIN ordenes o ON o.id = d.orden_id
    JOIN productos p ON p.id = d.producto_id
    WHERE o.status <> 'cancelado' AND year(o.created_at) IN (2024, 2025)
    GROUP BY ALL
), effects AS (
    SELECT *, q0 > 0 AND q1 > 0 AS steady, (v0 * 100)::HUGEINT * (q1 - q0) AS cents,
           if(steady, sign(cents) * ((2 * abs(cents) + q0) // (2 * q0)), 0)::DECIMAL(24,0) * 0.01
               AS volume
    FROM sold
)
SELECT categoria_id,
       sum(v0)::DECIMAL(22,2) AS ventas_antes,
       sum(v1)::DECIMAL(22,2) AS ventas_despues,
       sum(volume)::DECIMAL(22,2) AS efecto_volumen,
       sum(if(steady, v1 - v0 - volume, 0))::DECIMAL(22,2) AS efecto_precio,
       sum(if(NOT steady AND q1 > 0, v1 - v0, 0))::DECIMAL(22,2) AS efecto_nuevos,
       sum(if(q1 <= 0, v1 - v0, 0))::DECIMAL(22,2) AS efecto_retirados
FROM effects
GROUP BY categoria_id
