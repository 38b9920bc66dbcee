-- The mean is rounded in whole cents, because a decimal division would go through doubles.
WITH held AS (
    SELECT categoria_id AS id, count(*) AS n, (sum(precio) * 100)::HUGEINT AS cents,
           sum(stock)::BIGINT AS stock_total
    FROM productos
    GROUP BY categoria_id
)
SELECT nombre AS categoria,
       coalesce(n, 0) AS total_productos,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS precio_promedio,
       stock_total
FROM categorias LEFT JOIN held USING (id)
ORDER BY total_productos DESC, id
