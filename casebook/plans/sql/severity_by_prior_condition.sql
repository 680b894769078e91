SELECT *, count(*) AS casos
FROM (
    SELECT
        if(ds_encerramento_grave.$says_yes, 'grave', 'nao grave') AS condicao_grave,
        EXISTS (
            FROM paciente p
            WHERE p.nu_notificacao = e.nu_notificacao AND ds_doencas_pre_existentes.$trimmed != ''
        ) AS has_prior_condition
    FROM evento e
)
GROUP BY ALL
