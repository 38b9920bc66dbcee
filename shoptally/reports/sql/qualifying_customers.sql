SELECT usuario_id, count(*) AS ordenes, sum(total)::DECIMAL(22, 2) AS total
FROM ordenes
WHERE year(created_at) = 2025
GROUP BY usuario_id
HAVING count(*) >= 2 OR sum(total) > 200
