WITH totals AS (
    SELECT created_at::DATE AS dia, count(*) AS n, (sum(total) * 100)::HUGEINT AS cents
    FROM ordenes
    WHERE created_at IS NOT NULL AND status != 'cancelado'
    GROUP BY ALL
)
SELECT dia, n AS ordenes, (cents * 0.01)::DECIMAL(22, 2) AS monto_total,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS promedio_orden
FROM totals
