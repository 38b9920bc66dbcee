WITH accounts AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS address
    FROM usuarios
), heirs AS (
    SELECT id, if(address <> '', min(id) OVER (PARTITION BY address), id) AS heir FROM accounts
)
SELECT u.id AS usuario_id, u.email, count(DISTINCT h.id) AS cuentas, count(o.id) AS ordenes,
       coalesce(sum(o.total), 0)::DECIMAL(22,2) AS monto
FROM heirs h
JOIN usuarios u ON u.id = h.heir
LEFT JOIN ordenes o ON o.usuario_id = h.id
GROUP BY ALL
