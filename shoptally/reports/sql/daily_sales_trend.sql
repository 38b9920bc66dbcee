WITH sales AS (
    SELECT created_at::DATE AS dia, total FROM ordenes WHERE status != 'cancelado'
), calendar AS (
    SELECT unnest(generate_series(min(dia), max(dia), INTERVAL 1 DAY))::DATE AS dia FROM sales
), days AS (
    SELECT dia, count(total) AS ordenes, coalesce(sum(total), 0)::DECIMAL(22, 2) AS monto
    FROM calendar LEFT JOIN sales USING (dia)
    GROUP BY dia
)
SELECT *,
       (sum(monto) OVER (ORDER BY dia ROWS 6 PRECEDING))::DECIMAL(22, 2) AS monto_7_dias,
       (sum(monto) OVER (PARTITION BY last_day(dia) ORDER BY dia))::DECIMAL(22, 2) AS monto_mes,
       (monto - lag(monto, 7, 0) OVER (ORDER BY dia))::DECIMAL(22, 2) AS cambio_semanal
FROM days
