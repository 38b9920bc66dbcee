WITH habits AS (
    SELECT usuario_id,
           greatest(DATE '2026-01-21' - max(created_at)::DATE, 0)::INT AS recencia_dias,
           count(*) AS ordenes,
           sum(total)::DECIMAL(22, 2) AS gasto,
           count(*) OVER () AS n
    FROM ordenes
    WHERE created_at IS NOT NULL AND status != 'cancelado'
      AND usuario_id IN (SELECT id FROM usuarios)
    GROUP BY usuario_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recencia_dias DESC) - 1) // n)::INT AS puntaje_r,
       (1 + 5 * (rank() OVER (ORDER BY ordenes) - 1) // n)::INT AS puntaje_f,
       (1 + 5 * (rank() OVER (ORDER BY gasto) - 1) // n)::INT AS puntaje_m
FROM habits
