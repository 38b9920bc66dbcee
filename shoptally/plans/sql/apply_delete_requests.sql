WITH o AS (
    SELECT *, EXISTS (FROM bajas WHERE orden_id = ordenes.id) AS gone FROM ordenes
), d AS (
    SELECT *, orden_id IN (SELECT id FROM o WHERE gone) AS gone FROM orden_detalles
), u AS (
    SELECT EXISTS (FROM bajas WHERE usuario_id = usuarios.id) AS asked,
           id IN (SELECT usuario_id FROM o WHERE NOT gone) AS used
    FROM usuarios
), p AS (
    SELECT categoria_id, EXISTS (FROM bajas WHERE producto_id = productos.id) AS asked,
           id IN (SELECT producto_id FROM d WHERE NOT gone) AS used
    FROM productos
), c AS (
    SELECT EXISTS (FROM bajas WHERE categoria_id = categorias.id) AS asked,
           id IN (SELECT categoria_id FROM p WHERE used OR NOT asked) AS used
    FROM categorias
), totals (tabla, borrados, bloqueados, given) AS (
    SELECT 'ordenes', count(*) FILTER (gone), 0, count(*) FROM o
    UNION ALL SELECT 'orden_detalles', count(*) FILTER (gone), 0, count(*) FROM d
    UNION ALL
    SELECT 'usuarios', count(*) FILTER (asked > used), count(*) FILTER (asked AND used), count(*)
    FROM u
    UNION ALL
    SELECT 'productos', count(*) FILTER (asked > used), count(*) FILTER (asked AND used), count(*)
    FROM p
    UNION ALL
    SELECT 'categorias', count(*) FILTER (asked > used), count(*) FILTER (asked AND used), count(*)
    FROM c
)
SELECT tabla, borrados, bloqueados, given - borrados AS quedan FROM totals
