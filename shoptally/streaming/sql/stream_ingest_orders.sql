WITH prepared AS (
    SELECT fila_id,
           if('usuario_id' IN omitidas, NULL, usuario_id) AS usuario_id,
           if('total' IN omitidas, 0, round(total, 2)) AS total,
           if('status' IN omitidas, 'pendiente', status) AS status,
           if('created_at' IN omitidas, TIMESTAMP '2026-01-21 12:00:00', created_at) AS created_at
    FROM carga_ordenes
), judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM usuarios WHERE id = usuario_id) THEN 'usuario_invalido'
                WHEN (total BETWEEN 0 AND 9999999999.99) IS NOT TRUE THEN 'total_invalido'
                WHEN status IN ('pendiente', 'pagado', 'enviado', 'entregado', 'cancelado')
                    THEN 'aceptada'
                ELSE 'status_invalido' END AS resultado
    FROM prepared
)
SELECT fila_id, resultado, usuario_id, total::DECIMAL(12, 2) AS total, status, created_at
FROM judged WHERE resultado = 'aceptada'
UNION ALL BY NAME
SELECT fila_id, resultado FROM judged WHERE resultado != 'aceptada'
