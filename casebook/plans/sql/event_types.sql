SELECT
    ds_evento_adverso,
    count(*) AS casos,
    row_number() OVER (ORDER BY count(*) DESC, ds_evento_adverso) AS position
FROM evento
GROUP BY ds_evento_adverso
