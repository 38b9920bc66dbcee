WITH kept_products AS (
    SELECT * FROM productos WHERE categoria_id IN (SELECT id FROM categorias)
), kept_orders AS (
    SELECT * FROM ordenes WHERE usuario_id IN (SELECT id FROM usuarios)
), kept_lines AS (
    SELECT *
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM kept_orders) AND producto_id IN (SELECT id FROM kept_products)
), totals (tabla, registros, given, importe) AS (
    SELECT 'categorias', count(*), count(*), NULL FROM categorias
    UNION ALL SELECT 'usuarios', count(*), count(*), NULL FROM usuarios
    UNION ALL
    SELECT 'productos', count(*), (SELECT count(*) FROM productos), sum(precio) FROM kept_products
    UNION ALL
    SELECT 'ordenes', count(*), (SELECT count(*) FROM ordenes), sum(total) FROM kept_orders
    UNION ALL
    SELECT 'orden_detalles', count(*), (SELECT count(*) FROM orden_detalles), sum(subtotal)
    FROM kept_lines
)
SELECT tabla, registros, given - registros AS en_cuarentena, importe::DECIMAL(22, 2) AS importe
FROM totals
