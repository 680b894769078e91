WITH stored AS (
    SELECT 'evento' AS table_name, column_name FROM (DESCRIBE evento)
    UNION ALL SELECT 'vacina', column_name FROM (DESCRIBE vacina)
    UNION ALL SELECT 'medicamento', column_name FROM (DESCRIBE medicamento)
    UNION ALL SELECT 'paciente', column_name FROM (DESCRIBE paciente)
    UNION ALL SELECT 'localidade', column_name FROM (DESCRIBE localidade)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM kept_typed) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    (SELECT count(*) FROM kept_typed) AS n_rows,
    count(cell) AS n_filled,
    count(DISTINCT cell) AS n_distinct
FROM stored LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
