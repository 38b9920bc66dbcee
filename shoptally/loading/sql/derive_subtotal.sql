SELECT fila_id, lote_id,
       if('cantidad' IN omitidas OR 'precio_unitario' IN omitidas, NULL,
          try_cast(cantidad::DECIMAL(20, 0) * round(precio_unitario, 2) AS DECIMAL(12, 2))
       ) AS subtotal
FROM carga_detalles
