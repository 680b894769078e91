SELECT
    nu_notificacao,
    count(*) AS n_before,
    if(nu_notificacao.contains('BELGIUM'), 0, n_before) AS n_after,
    row_number() OVER (ORDER BY count(*) DESC, nu_notificacao) AS position
FROM (SELECT nu_notificacao.$present.$cleaned AS nu_notificacao FROM flat_register)
WHERE nu_notificacao IS NOT NULL
GROUP BY nu_notificacao
