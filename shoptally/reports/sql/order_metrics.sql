WITH grains AS (
    SELECT 'cliente' AS grano, usuario_id, NULL::DATE AS dia, total FROM ordenes
    UNION ALL SELECT 'dia', NULL, created_at::DATE, total FROM ordenes
    UNION ALL SELECT 'cliente_dia', usuario_id, created_at::DATE, total FROM ordenes
), totals AS (
    SELECT grano, usuario_id, dia, count(*) AS n, (sum(total) * 100)::HUGEINT AS cents
    FROM grains
    GROUP BY ALL
)
SELECT grano, usuario_id, dia, n AS ordenes, (cents * 0.01)::DECIMAL(22, 2) AS total,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS promedio
FROM totals
