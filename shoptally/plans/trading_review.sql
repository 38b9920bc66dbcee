-- The trading review: the default script of run_report_script, and a pattern for writing others.
-- Each report states its grain and is followed by a control that goes back to the base tables.

-- Report. Grain: a calendar month. Metrics: orders placed, orders cancelled and amount kept.
SELECT trunc(created_at::date, 'month') AS mes,
       count(*) AS ordenes,
       count(*) FILTER (WHERE status = 'cancelado') AS canceladas,
       sum(total) FILTER (WHERE status <> 'cancelado') AS monto
FROM ordenes
GROUP BY mes
ORDER BY mes;

-- Control: the months must add up to these figures.
SELECT count(*) AS ordenes, sum(total) FILTER (WHERE status <> 'cancelado') AS monto
FROM ordenes;

-- Report. Grain: a product without stock that sold in the last 30 days. Metric: units sold.
WITH demanda AS (
    SELECT producto_id, sum(cantidad) AS unidades
    FROM orden_detalles
    WHERE orden_id IN (SELECT id FROM ordenes WHERE created_at >= CURRENT_DATE - INTERVAL '30 days')
    GROUP BY producto_id
)
SELECT productos.codigo, categorias.nombre AS categoria, demanda.unidades
FROM demanda
JOIN productos ON productos.id = demanda.producto_id
LEFT JOIN categorias ON categorias.id = productos.categoria_id
WHERE productos.stock = 0;

-- Control: the report cannot have more rows than this.
SELECT count(*) AS agotados FROM productos WHERE stock = 0;

-- Report. Grain: a disabled account with unpaid orders. Metric: amount owed.
WITH deuda AS (
    SELECT usuario_id, sum(total) AS adeudado
    FROM ordenes
    WHERE status = 'pendiente'
    GROUP BY usuario_id
)
SELECT deuda.usuario_id, usuarios.email, deuda.adeudado
FROM deuda
JOIN usuarios ON usuarios.id = deuda.usuario_id
WHERE NOT usuarios.activo;

-- Control: the accounts must add up to this amount.
SELECT sum(total) AS adeudado
FROM ordenes
WHERE status = 'pendiente' AND usuario_id IN (SELECT id FROM usuarios WHERE NOT activo);
