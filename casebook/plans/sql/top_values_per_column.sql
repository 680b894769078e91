SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER
        AS position,
    value,
    count(*) AS n_rows
FROM (
    SELECT
        column_name,
        if(column_name IN ('ds_dia_duracao_ea', 'nu_mes_gestante', 'nu_idade'), cell, cleaned)
            AS value
    FROM kept_cells
)
GROUP BY column_name, value
QUALIFY position <= 10
