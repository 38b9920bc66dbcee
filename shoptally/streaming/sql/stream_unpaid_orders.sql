WITH pending AS (
    SELECT orden_id, min(updated_at) AS pendiente_desde
    FROM orden_cambios
    WHERE status = 'pendiente'
    GROUP BY ALL
), waits AS (
    SELECT orden_id, pendiente_desde,
           min(updated_at) FILTER (status != 'pendiente' AND updated_at >= pendiente_desde)
               AS resuelta_at
    FROM pending JOIN orden_cambios USING (orden_id)
    GROUP BY orden_id, pendiente_desde
)
SELECT *
FROM waits
WHERE pendiente_desde + INTERVAL 24 HOUR
      < coalesce(resuelta_at, (SELECT max(updated_at) FROM orden_cambios))
