WITH cuts AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS corte
), states AS (
    SELECT corte, usuario_id, max(created_at) >= corte - INTERVAL 90 DAY AS active
    FROM cuts JOIN ordenes ON created_at < corte
    WHERE usuario_id IN (SELECT id FROM usuarios)
    GROUP BY corte, usuario_id
), moves AS (
    SELECT *, lag(active) OVER (PARTITION BY usuario_id ORDER BY corte) AS was_active FROM states
)
SELECT corte::DATE AS corte,
       count(*) FILTER (active) AS activos,
       count(*) FILTER (NOT active) AS inactivos,
       count(*) FILTER (was_active AND NOT active) AS perdidos,
       count(*) FILTER (active AND NOT was_active) AS recuperados
FROM cuts LEFT JOIN moves USING (corte)
WHERE corte >= '2023-02-01'
GROUP BY ALL
