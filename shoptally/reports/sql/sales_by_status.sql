WITH totals AS (
    SELECT status, count(*) AS n, (sum(total) * 100)::HUGEINT AS cents FROM ordenes GROUP BY ALL
)
SELECT status, n AS cantidad_ordenes, (cents * 0.01)::DECIMAL(22, 2) AS monto_total,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS promedio_orden
FROM totals
ORDER BY n DESC, status
