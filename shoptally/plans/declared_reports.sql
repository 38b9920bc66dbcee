-- The default file of run_declared_reports, and a pattern for writing others.

/*
REPORTE 1: top_products_by_revenue
Grain (una fila representa): Un producto
Métrica(s): SUM(subtotal)
*/
WITH ventas AS (
    SELECT producto_id, sum(subtotal) AS total_ventas
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE status <> 'cancelado')
    GROUP BY producto_id
)
SELECT producto_id, nombre AS producto_nombre, total_ventas
FROM ventas JOIN productos ON id = producto_id
ORDER BY total_ventas DESC, producto_id
LIMIT 5;

-- VERIFY: the number of rows, from the base tables.
SELECT least(count(*), 5) AS filas
FROM productos
WHERE id IN (
    SELECT DISTINCT producto_id
    FROM orden_detalles JOIN ordenes ON ordenes.id = orden_id AND status <> 'cancelado'
);

-- VERIFY: five of the rows, added up by another route.
SELECT producto_id, max(nombre) AS producto_nombre, sum(subtotal) AS total_ventas
FROM orden_detalles
JOIN ordenes ON ordenes.id = orden_id AND status <> 'cancelado'
JOIN productos ON productos.id = producto_id
GROUP BY producto_id
ORDER BY total_ventas DESC, producto_id
LIMIT 5;

/*
REPORTE 2: frequent_customers
Grain (una fila representa): Un usuario
Métrica(s): COUNT(id)
*/
WITH compras AS (
    SELECT usuario_id, count(id) AS ordenes_count
    FROM ordenes WHERE status <> 'cancelado' GROUP BY usuario_id
)
SELECT usuario_id, nombre AS usuario_nombre, email, ordenes_count
FROM compras JOIN usuarios ON id = usuario_id AND ordenes_count >= 3
ORDER BY ordenes_count DESC, usuario_id;

-- VERIFY: the number of rows, from the base tables.
SELECT count(*) AS filas
FROM usuarios
WHERE id IN (
    SELECT usuario_id FROM ordenes GROUP BY usuario_id HAVING count_if(status <> 'cancelado') >= 3
);

-- VERIFY: five of the rows.
SELECT usuario_id, nombre AS usuario_nombre, email, ordenes_count
FROM (SELECT usuario_id, count_if(status <> 'cancelado') AS ordenes_count FROM ordenes GROUP BY 1)
JOIN usuarios ON id = usuario_id AND ordenes_count >= 3
ORDER BY usuario_id
LIMIT 5;

/*
REPORTE 3: order_summary
Grain (una fila representa): Una orden
Métrica(s): COUNT(id); SUM(cantidad)
*/
WITH contenido AS (
    SELECT orden_id, count(id) AS lineas, sum(cantidad) AS unidades
    FROM orden_detalles GROUP BY orden_id
)
SELECT ordenes.id AS orden_id, nombre AS cliente, email, total, status,
       coalesce(lineas, 0) AS productos_distintos, unidades AS items_totales
FROM ordenes
JOIN usuarios ON usuarios.id = usuario_id
LEFT JOIN contenido ON contenido.orden_id = ordenes.id;

-- VERIFY: the number of rows, from the base tables.
SELECT count(*) AS filas FROM ordenes WHERE usuario_id IN (SELECT id FROM usuarios);

-- VERIFY: five of the rows.
WITH muestra AS (
    SELECT ordenes.id AS orden_id, nombre AS cliente, email, total, status
    FROM ordenes JOIN usuarios ON usuarios.id = usuario_id
    ORDER BY orden_id
    LIMIT 5
)
SELECT orden_id, cliente, email, total, status,
       count(id) AS productos_distintos, sum(cantidad) AS items_totales
FROM muestra LEFT JOIN orden_detalles USING (orden_id)
GROUP BY orden_id, cliente, email, total, status;
