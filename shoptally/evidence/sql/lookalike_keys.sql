WITH keys (tabla, id, valor) AS (
    SELECT 'categorias', id, nombre FROM categorias
    UNION ALL SELECT 'usuarios', id, email FROM usuarios
    UNION ALL SELECT 'productos', id, codigo FROM productos
)
SELECT *, min(id) OVER alike AS primer_id, count(*) OVER alike AS filas
FROM keys
WINDOW alike AS (PARTITION BY tabla, lower(trim(valor, ' ')))
QUALIFY count(DISTINCT valor) OVER alike > 1
