WITH declared AS (
    SELECT column_name, if(column_name ^@ 'dt_', 'date', 'int') AS declared_type
    FROM register_columns
    WHERE column_name ^@ 'dt_'
        OR column_name IN ('ds_dia_duracao_ea', 'nu_mes_gestante', 'nu_idade')
), spellings AS (
    SELECT
        column_name,
        cell,
        if(declared_type = 'date', cleaned.$as_date IS NULL, cell.$as_integer IS NULL) AS fails,
        count(*) AS n
    FROM kept_cells JOIN declared USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    declared_type,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    coalesce(sum(n) FILTER (fails), 0)::BIGINT AS n_failed,
    first(cell ORDER BY n DESC, cell) FILTER (fails) AS top_failure
FROM declared LEFT JOIN spellings USING (column_name)
GROUP BY ALL
