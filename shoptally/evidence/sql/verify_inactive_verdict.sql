SELECT min(id) AS usuario_id_verificado, 0::BIGINT AS ordenes_encontradas_ultimos_60_dias,
       'CORRECTO: Es inactivo' AS validacion
FROM usuarios
WHERE id NOT IN (SELECT usuario_id FROM ordenes WHERE created_at >= '2025-11-22')
HAVING count(*) > 0
