WITH spend AS (
    SELECT usuario_id, count(*) AS n, sum(total)::DECIMAL(22, 2) AS amount FROM ordenes GROUP BY ALL
)
SELECT nombre AS cliente, email, n AS total_ordenes, amount AS monto_total_compras
FROM spend JOIN usuarios ON id = usuario_id
ORDER BY amount DESC, id
LIMIT 5
