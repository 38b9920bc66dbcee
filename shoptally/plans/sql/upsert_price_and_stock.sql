WITH offers AS (
    SELECT fila_id, codigo[:50] AS codigo, nombre[:200] AS nombre, round(precio, 2) AS price,
           if('stock' IN omitidas, NULL, stock) AS units, categoria_id
    FROM carga_productos AS given
    WHERE list_has_any(omitidas, ['codigo', 'nombre', 'precio', 'categoria_id']) IS NOT TRUE
      AND length(rtrim(given.codigo, ' ')) <= 50
      AND length(rtrim(given.nombre, ' ')) <= 200
      AND round(precio, 2) BETWEEN 0 AND 99999999.99
      AND ('stock' IN omitidas OR stock BETWEEN 0 AND 2147483647)
      AND categoria_id IN (SELECT id FROM categorias)
), winners AS (
    SELECT * FROM offers QUALIFY fila_id = max(fila_id) OVER (PARTITION BY codigo)
)
SELECT id, codigo, productos.nombre, coalesce(price, precio)::DECIMAL(10, 2) AS precio,
       coalesce(units, stock)::INT AS stock, productos.categoria_id,
       if(fila_id IS NULL, 'intacto', 'actualizado') AS accion
FROM productos LEFT JOIN winners USING (codigo)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM productos) + row_number() OVER (ORDER BY fila_id),
       codigo, nombre, price::DECIMAL(10, 2), coalesce(units, 0)::INT, categoria_id, 'insertado'
FROM winners ANTI JOIN productos USING (codigo)
