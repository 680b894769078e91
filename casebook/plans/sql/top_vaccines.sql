SELECT
    (row_number() OVER (ORDER BY count(*) DESC, ds_imuno))::INTEGER AS position,
    ds_imuno,
    count(*) AS casos
FROM vacina
GROUP BY ds_imuno
QUALIFY position <= 10
