WITH texts AS (
    SELECT 'evento' AS table_name, COLUMNS(*)::VARCHAR FROM evento
    UNION ALL BY NAME SELECT 'vacina' AS table_name, COLUMNS(*)::VARCHAR FROM vacina
    UNION ALL BY NAME SELECT 'medicamento' AS table_name, COLUMNS(*)::VARCHAR FROM medicamento
    UNION ALL BY NAME SELECT 'paciente' AS table_name, COLUMNS(*)::VARCHAR FROM paciente
    UNION ALL BY NAME SELECT 'localidade' AS table_name, COLUMNS(*)::VARCHAR FROM localidade
), cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS number, * FROM texts)
    UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (number, table_name))))
), pairs AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent, a.cell x, b.cell y, count(*) AS n
    FROM cells a JOIN cells b USING (table_name, number)
    GROUP BY ALL
), by_determinant AS (
    SELECT
        table_name,
        determinant,
        dependent,
        sum(size) AS total,
        count(*) AS groups,
        count(*) FILTER (variants > 1) AS broken,
        sum(size - largest) AS violations
    FROM (
        SELECT * EXCLUDE (y, n), sum(n) size, max(n) largest, count(*) variants FROM pairs GROUP BY ALL
    )
    GROUP BY ALL
), by_dependent AS (
    SELECT table_name, determinant, dependent, sum(size) - max(size) AS baseline
    FROM (SELECT * EXCLUDE (x, n), sum(n) AS size FROM pairs GROUP BY ALL)
    GROUP BY ALL
), names AS (
    SELECT table_name, a.column_name AS determinant, b.column_name AS dependent
    FROM information_schema.columns a JOIN information_schema.columns b USING (table_name)
    WHERE table_name IN ('evento', 'vacina', 'medicamento', 'paciente', 'localidade')
        AND a.column_name != b.column_name
)
SELECT
    names.*,
    coalesce(total, 0)::BIGINT AS n_rows,
    coalesce(groups, 0) AS n_groups,
    coalesce(broken, 0) AS n_broken_groups,
    coalesce(violations, 0)::BIGINT AS n_violations,
    coalesce(baseline, 0)::BIGINT AS n_baseline,
    (baseline - violations) / nullif(baseline, 0) AS strength
FROM names NATURAL LEFT JOIN by_determinant NATURAL LEFT JOIN by_dependent
