SELECT
    *,
    year(dt_notificacao)::INTEGER AS ano,
    if(ds_encerramento_grave.$says_yes, 'grave', 'nao grave') AS condicao_grave
FROM evento
WHERE ano BETWEEN 2021 AND 2024
