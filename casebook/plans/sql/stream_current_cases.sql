SELECT
    nu_notificacao,
    update_id,
    changed_at,
    dt_notificacao.$cleaned.$as_date AS dt_notificacao,
    ds_situacao_notificacao.$present.$cleaned AS ds_situacao_notificacao,
    ds_encerramento_grave.$cleaned.$says_yes AS severe
FROM last_updates
WHERE change_type != 'delete'
