WITH spend AS (
    SELECT usuario_id, sum(total)::DECIMAL(22, 2) AS total, count(*) OVER () AS n,
           (sum(sum(total)) OVER () * 100)::HUGEINT AS cents
    FROM ordenes
    GROUP BY usuario_id
)
SELECT usuario_id, total,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(22, 2) AS promedio_global
FROM spend
WHERE (total * 100)::HUGEINT * n > cents
