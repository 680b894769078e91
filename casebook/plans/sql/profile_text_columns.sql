WITH counts AS (SELECT column_name, cleaned, count(*) AS n FROM kept_cells GROUP BY ALL)
SELECT
    column_name,
    position,
    coalesce(sum(n), 0)::BIGINT AS n_filled,
    count(n) AS n_distinct,
    first(cleaned ORDER BY n DESC, cleaned) AS top_value,
    max(n) AS top_count
FROM register_columns LEFT JOIN counts USING (column_name)
WHERE column_name NOT IN ('ds_dia_duracao_ea', 'nu_mes_gestante', 'nu_idade')
GROUP BY ALL
