SELECT
    ds_diagnostico,
    count(*) AS casos,
    row_number() OVER (ORDER BY count(*) DESC, ds_diagnostico) AS position
FROM evento
GROUP BY ds_diagnostico
