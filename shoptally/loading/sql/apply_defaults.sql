SELECT fila_id,
       lote_id,
       if('id' IN omitidas, NULL, id) AS id,
       if('usuario_id' IN omitidas, NULL, usuario_id) AS usuario_id,
       if('total' IN omitidas, 0, total) AS total,
       if('status' IN omitidas, 'pendiente', status) AS status,
       if('created_at' IN omitidas, TIMESTAMP '2026-01-21 12:00:00', created_at) AS created_at,
       if('updated_at' IN omitidas, TIMESTAMP '2026-01-21 12:00:00', updated_at) AS updated_at
FROM carga_ordenes
