WITH counts AS (
    SELECT
        column_name,
        position,
        count(cell.$present) AS n_values,
        count(*) FILTER (
            cell.regexp_full_match(' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
        ) AS n_numeric,
        count(try_cast(cell AS BIGINT)) FILTER (cell.regexp_full_match(' *[+-]?[0-9]+ *'))
            AS n_whole
    FROM register_columns LEFT JOIN raw_cells USING (column_name, position)
    GROUP BY ALL
)
SELECT
    column_name,
    position,
    CASE
        WHEN column_name IN ('nu_notificacao', 'co_imuno') OR column_name ^@ 'dt_' THEN 'string'
        WHEN n_values = 0 THEN 'string'
        WHEN n_whole = n_values THEN 'bigint'
        WHEN n_numeric = n_values THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    n_values,
    n_numeric,
    n_whole
FROM counts
