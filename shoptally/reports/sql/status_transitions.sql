WITH openings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM orden_cambios WHERE updated_at IS NOT NULL)
    WINDOW feed AS (PARTITION BY orden_id ORDER BY updated_at, cambio_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER feed
), moves AS (
    SELECT status, lead(status) OVER periods AS siguiente,
           date_diff('microsecond', updated_at, lead(updated_at) OVER periods) / 3.6e9 AS hours
    FROM openings
    WINDOW periods AS (PARTITION BY orden_id ORDER BY updated_at, cambio_id)
)
SELECT status, siguiente, count(*) AS veces, avg(hours) AS horas_promedio, max(hours) AS horas_max
FROM moves
GROUP BY ALL
