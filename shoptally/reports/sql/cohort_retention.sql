WITH placed AS (
    SELECT usuario_id, total, date_trunc('month', created_at)::DATE AS mes,
           min(mes) OVER (PARTITION BY usuario_id) AS cohorte
    FROM ordenes
    WHERE created_at IS NOT NULL AND usuario_id IN (SELECT id FROM usuarios)
), sizes AS (
    SELECT cohorte, count(DISTINCT usuario_id) AS tamano FROM placed GROUP BY ALL
)
SELECT cohorte, date_diff('month', cohorte, mes)::INT AS meses,
       count(DISTINCT usuario_id) AS usuarios, tamano,
       count(DISTINCT usuario_id) / tamano AS retencion, sum(total)::DECIMAL(22, 2) AS monto
FROM placed JOIN sizes USING (cohorte)
GROUP BY cohorte, mes, tamano
