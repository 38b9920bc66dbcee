SELECT categoria_id, sum(subtotal)::DECIMAL(22, 2) AS total_ventas, total_ventas AS recompute_total
FROM orden_detalles JOIN productos ON productos.id = producto_id
WHERE categoria_id IN (SELECT id FROM categorias)
GROUP BY categoria_id
ORDER BY total_ventas DESC, categoria_id
LIMIT 1
