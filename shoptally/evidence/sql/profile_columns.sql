WITH counts AS (
    SELECT 'categorias' AS tabla, count(*) AS filas,
           [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM categorias
    UNION ALL BY NAME
    SELECT 'usuarios' AS tabla, count(*) AS filas, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM usuarios
    UNION ALL BY NAME
    SELECT 'productos' AS tabla, count(*) AS filas, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM productos
    UNION ALL BY NAME
    SELECT 'ordenes' AS tabla, count(*) AS filas, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM ordenes
    UNION ALL BY NAME
    SELECT 'orden_detalles' AS tabla, count(*) AS filas,
           [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM orden_detalles
)
SELECT tabla, columna, filas, filas - figures[1] AS nulos, figures[2] AS distintos
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (tabla, filas)) INTO NAME columna VALUE figures)
