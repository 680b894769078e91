FROM (
    SELECT 'evento' AS table_name, nu_notificacao, count(*) AS n_rows,
        count(DISTINCT t) AS n_versions
    FROM evento t GROUP BY ALL
    UNION ALL
    SELECT 'paciente', nu_notificacao, count(*), count(DISTINCT t) FROM paciente t GROUP BY ALL
    UNION ALL
    SELECT 'localidade', nu_notificacao, count(*), count(DISTINCT t) FROM localidade t GROUP BY ALL
)
WHERE n_rows > 1 OR nu_notificacao IS NULL
