SELECT date_trunc('month', created_at)::DATE AS mes, count(*) AS usuarios
FROM usuarios
GROUP BY ALL
