SELECT
    ds_imuno,
    ds_lote_imuno,
    count(DISTINCT nu_notificacao) AS graves,
    min(dt_notificacao) AS first_day,
    max(dt_notificacao) AS last_day
FROM evento JOIN vacina USING (nu_notificacao)
WHERE ds_encerramento_grave.$says_yes AND ds_imuno IS NOT NULL AND ds_lote_imuno IS NOT NULL
GROUP BY ALL
HAVING graves >= 3
