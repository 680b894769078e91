SELECT
    ds_imuno,
    count(*) FILTER (outcome = 'cura') AS cura,
    count(*) FILTER (outcome = 'cura c sequelas') AS sequelas,
    count(*) FILTER (outcome = 'em acompanhamento') AS acompanhamento,
    count(*) FILTER (outcome = 'obito') AS obito,
    count(*) - cura - sequelas - acompanhamento - obito AS outros
FROM (SELECT nu_notificacao, ds_evolucao_caso.$label AS outcome FROM evento)
JOIN (SELECT DISTINCT nu_notificacao, ds_imuno FROM vacina) USING (nu_notificacao)
GROUP BY ds_imuno
