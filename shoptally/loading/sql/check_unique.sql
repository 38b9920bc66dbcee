WITH incoming (tabla, fila_id, given, width) AS (
    SELECT 'categorias', fila_id, if('nombre' IN omitidas, NULL, nombre), 100 FROM carga_categorias
    UNION ALL
    SELECT 'usuarios', fila_id, if('email' IN omitidas, NULL, email), 255 FROM carga_usuarios
    UNION ALL
    SELECT 'productos', fila_id, if('codigo' IN omitidas, NULL, codigo), 50 FROM carga_productos
), cut AS (
    SELECT tabla, fila_id, if(trim(given[width + 1:], ' ') = '', given[:width], given) AS valor
    FROM incoming
    WHERE given IS NOT NULL
), held (tabla, valor, ya_existe) AS (
    SELECT 'categorias', nombre, true FROM categorias
    UNION SELECT 'usuarios', email, true FROM usuarios
    UNION SELECT 'productos', codigo, true FROM productos
)
SELECT tabla, fila_id, valor, count(*) OVER (PARTITION BY tabla, valor) AS filas_carga,
       ya_existe IS TRUE AS ya_existe
FROM cut LEFT JOIN held USING (tabla, valor)
QUALIFY filas_carga > 1 OR ya_existe
