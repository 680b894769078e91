SELECT nu_notificacao, dt_notificacao, ds_reacao_ea
FROM evento
WHERE ds_reacao_ea.regexp_matches('falta de ar|desmaio|convuls(ao|oes)|garganta fech')
