SELECT
    column_name,
    position,
    count(r.position) AS n_rows,
    count(r.position) - count(cell.$present) AS n_null,
    count(*) FILTER (cell.$present.$cleaned.$trimmed = '') AS n_blank,
    n_null > 0 AS has_null
FROM register_columns LEFT JOIN raw_cells r USING (column_name, position)
GROUP BY column_name, position
