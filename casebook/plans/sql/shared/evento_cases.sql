SELECT
    nu_notificacao,
    bool_or(ds_encerramento_grave.$says_yes) AS severe,
    min(dt_notificacao) AS opened,
    max(dt_encerramento) AS closed
FROM evento
WHERE nu_notificacao IS NOT NULL
GROUP BY ALL
