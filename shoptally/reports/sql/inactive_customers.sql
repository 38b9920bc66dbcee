SELECT dias, id AS usuario_id, nombre AS usuario_nombre, email
FROM (SELECT unnest([60, 90]) AS dias, id, nombre, email FROM usuarios) AS customer
ANTI JOIN ordenes ON ordenes.usuario_id = customer.id AND created_at >= DATE '2026-01-21' - dias
ORDER BY dias, customer.id
