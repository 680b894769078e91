-- The typed event columns of each key's last update, unless that is a withdrawal.
SELECT
    nu_notificacao,
    (COLUMNS('^dt_(notif|receb|desf|invest|encerr).*')).$present.$cleaned.$as_date AS '\0',
    (COLUMNS(
        '^ds_(situ|atend|evol|evento|casual|conduta|diagn|encerr|tipo_encerr|class|reacao).*'
    )).$present.$cleaned AS '\0',
    ds_dia_duracao_ea.$as_integer AS ds_dia_duracao_ea
FROM last_updates
WHERE change_type != 'delete'
