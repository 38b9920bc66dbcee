WITH spend AS (
    SELECT usuario_id, count(*) AS ordenes_totales, sum(total)::DECIMAL(22, 2) AS gasto_historico
    FROM ordenes
    WHERE status != 'cancelado'
    GROUP BY ALL
)
SELECT id, nombre, email, ordenes_totales, gasto_historico
FROM spend JOIN usuarios ON id = usuario_id
WHERE gasto_historico > 500
ORDER BY gasto_historico DESC, id
LIMIT 5
