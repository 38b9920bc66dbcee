SELECT count(*) AS cantidad_big_spenders
FROM usuarios AS buyer
WHERE (SELECT sum(total) FROM ordenes WHERE usuario_id = buyer.id AND status != 'cancelado') > 500
