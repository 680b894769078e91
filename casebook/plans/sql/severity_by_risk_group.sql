WITH answers AS (
    SELECT flag, nu_notificacao, severe, max(answer.$label) AS membership
    FROM (SELECT COLUMNS(*)::VARCHAR FROM paciente)
    UNPIVOT (answer FOR flag IN (COLUMNS('^(ds|st)_.*')))
    JOIN evento_cases USING (nu_notificacao)
    WHERE answer.$label IN ('nao', 'sim')
    GROUP BY ALL
)
SELECT
    flag,
    count(*) FILTER (membership = 'sim') AS n_inside,
    count(*) FILTER (membership = 'sim' AND severe) AS severe_inside,
    count(*) FILTER (membership = 'nao') AS n_outside,
    count(*) FILTER (membership = 'nao' AND severe) AS severe_outside,
    (severe_inside / nullif(n_inside, 0)) / (nullif(severe_outside, 0) / n_outside) AS risk_ratio
FROM unnest([
    'ds_gestante', 'ds_mulher_amamentando', 'ds_profissional_saude', 'ds_profissional_seguranca',
    'ds_estrangeiro', 'st_comunidade_tradicional'
]) t(flag)
LEFT JOIN answers USING (flag)
GROUP BY flag
