SELECT fila_id, lote_id, status
FROM carga_ordenes
WHERE status NOT IN ('pendiente', 'pagado', 'enviado', 'entregado', 'cancelado')
  AND ('status' IN omitidas) IS NOT TRUE
