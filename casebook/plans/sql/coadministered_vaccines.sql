SELECT
    (a.ds_imuno).$label AS vaccine_a,
    (b.ds_imuno).$label AS vaccine_b,
    count(DISTINCT nu_notificacao) AS casos,
    count(DISTINCT nu_notificacao) FILTER (severe) AS graves,
    100 * graves / casos AS percentual_grave
FROM vacina a
JOIN vacina b USING (nu_notificacao, dt_aplicacao_imuno)
JOIN evento_cases USING (nu_notificacao)
WHERE vaccine_a < vaccine_b
GROUP BY vaccine_a, vaccine_b
