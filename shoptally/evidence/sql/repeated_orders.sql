SELECT id AS orden_id, usuario_id, total, status, created_at
FROM ordenes
WINDOW alike AS (PARTITION BY usuario_id, total ORDER BY created_at, id)
QUALIFY created_at <= lag(created_at) OVER alike + INTERVAL 5 MINUTE
