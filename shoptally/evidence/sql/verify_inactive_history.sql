SELECT usuarios.id AS usuario_id,
       count(*) FILTER (ordenes.created_at >= '2025-10-23') AS ordenes_en_90_dias,
       count(ordenes.id) AS ordenes_total,
       max(ordenes.created_at) AS ultima_orden
FROM usuarios LEFT JOIN ordenes ON ordenes.usuario_id = usuarios.id
GROUP BY usuarios.id
HAVING ordenes_en_90_dias = 0
