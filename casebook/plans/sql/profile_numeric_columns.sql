WITH numbers AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS v
    FROM kept_cells
    WHERE cell.regexp_full_match(' *[+-]?[0-9]+(\.[0-9]+)? *')
)
SELECT
    column_name,
    count(v) AS n_values,
    avg(v) AS mean,
    stddev_samp(v) AS stddev,
    min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value
FROM register_columns LEFT JOIN numbers USING (column_name)
WHERE column_name IN ('ds_dia_duracao_ea', 'nu_mes_gestante', 'nu_idade')
GROUP BY ALL
