WITH openings AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM orden_cambios WHERE updated_at IS NOT NULL)
    WINDOW feed AS (PARTITION BY orden_id ORDER BY updated_at, cambio_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER feed
)
SELECT orden_id, (row_number() OVER periods)::INT AS paso, status, updated_at AS desde,
       lead(updated_at) OVER periods AS hasta
FROM openings
WINDOW periods AS (PARTITION BY orden_id ORDER BY updated_at, cambio_id)
