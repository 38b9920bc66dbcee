WITH firsts AS (
    SELECT min(created_at) AS first_at
    FROM ordenes
    WHERE usuario_id IN (SELECT id FROM usuarios)
    GROUP BY usuario_id
)
SELECT date_trunc('month', first_at)::DATE AS mes, count(*) AS usuarios
FROM firsts
WHERE first_at IS NOT NULL
GROUP BY ALL
