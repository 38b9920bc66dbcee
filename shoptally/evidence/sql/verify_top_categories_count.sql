SELECT least(count(DISTINCT categoria_id), 7) AS filas
FROM productos
WHERE id IN (SELECT producto_id FROM orden_detalles)
  AND categoria_id IN (SELECT id FROM categorias)
