WITH sides AS (
    SELECT 'old' AS side, * FROM evento
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM evento ANTI JOIN last_updates USING (nu_notificacao)
    UNION ALL BY NAME
    SELECT 'new' AS side, * FROM revised_events
), sound AS (
    SELECT *, year(dt_notificacao)::INTEGER AS ano, ds_encerramento_grave.$says_yes AS severe
    FROM sides
    WHERE NOT nu_notificacao.$is_corrupt
), classes AS (
    SELECT side, ano, severe, count(nu_notificacao) AS n FROM sound GROUP BY ALL
), figures(side, report, ano, label, value) AS (
    SELECT side, 'volume', ano, NULL::VARCHAR, count(*)::DOUBLE FROM sound GROUP BY side, ano
    UNION ALL
    SELECT side, 'gravidade', ano, if(severe, 'grave', 'nao grave'), n FROM classes
    UNION ALL
    SELECT side, 'conduta', ano, ds_conduta, count(nu_notificacao) FROM sound GROUP BY ALL
    UNION ALL
    SELECT
        side,
        'percentual_grave',
        ano,
        NULL,
        if(count(*) = 2, 100 * max(n) FILTER (severe) / nullif(sum(n), 0), NULL)
    FROM classes
    GROUP BY side, ano
)
SELECT
    report,
    ano,
    label,
    max(value) FILTER (side = 'old') AS old_value,
    max(value) FILTER (side = 'new') AS new_value
FROM figures
WHERE report = 'volume' OR ano BETWEEN 2021 AND 2025
GROUP BY ALL
