-- Covers the rules that an export can break; its ids are unique and its required columns filled.
WITH tests AS (
    SELECT 'categorias' AS tabla, id,
           length(nombre) > 100 AS "longitud:nombre",
           count(*) OVER (PARTITION BY nombre) > 1 AS "unico:nombre"
    FROM categorias
    UNION ALL BY NAME
    SELECT 'usuarios' AS tabla, id,
           length(email) > 255 AS "longitud:email",
           length(nombre) > 100 AS "longitud:nombre",
           length(password_hash) > 255 AS "longitud:password_hash",
           count(*) OVER (PARTITION BY email) > 1 AS "unico:email"
    FROM usuarios
    UNION ALL BY NAME
    SELECT 'productos' AS tabla, id,
           length(codigo) > 50 AS "longitud:codigo",
           length(nombre) > 200 AS "longitud:nombre",
           precio < 0 AS "rango:precio",
           stock < 0 AS "rango:stock",
           count(*) OVER (PARTITION BY codigo) > 1 AS "unico:codigo"
    FROM productos
    UNION ALL BY NAME
    SELECT 'ordenes' AS tabla, id,
           total < 0 AS "rango:total",
           length(status) > 20 AS "longitud:status",
           status NOT IN ('pendiente', 'pagado', 'enviado', 'entregado', 'cancelado')
               AS "dominio:status"
    FROM ordenes
    UNION ALL BY NAME
    SELECT 'orden_detalles' AS tabla, id,
           cantidad <= 0 AS "rango:cantidad",
           precio_unitario < 0 AS "rango:precio_unitario",
           subtotal != cantidad::DECIMAL(20, 0) * precio_unitario AS "calculada:subtotal",
           count(*) OVER (PARTITION BY orden_id, producto_id) > 1 AS "unico:orden_id, producto_id"
    FROM orden_detalles
)
SELECT tabla, id, split_part(test, ':', 1) AS regla, split_part(test, ':', 2) AS columna
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (tabla, id)) INTO NAME test VALUE fails)
WHERE fails
