SELECT
    date_trunc('month', dt_notificacao.$cleaned.$as_date)::DATE AS mes,
    year(mes)::INTEGER AS ano,
    ds_imuno.$item_set AS vaccines,
    ds_evento_adverso.$item_set AS reactions
FROM kept_raw
