WITH RECURSIVE signatures AS (
    SELECT DISTINCT
        nu_notificacao, ds_sexo, nu_idade, no_estado, no_municipio, ds_lote_imuno,
        dt_aplicacao_imuno
    FROM vacina JOIN paciente USING (nu_notificacao) JOIN localidade USING (nu_notificacao)
), links AS (
    SELECT DISTINCT a.nu_notificacao AS one, b.nu_notificacao AS other
    FROM signatures a
    JOIN signatures b
        USING (ds_sexo, nu_idade, no_estado, no_municipio, ds_lote_imuno, dt_aplicacao_imuno)
), reached AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS nu_notificacao, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
HAVING cluster_size > 1
