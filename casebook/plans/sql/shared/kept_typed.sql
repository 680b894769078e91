SELECT
    (COLUMNS('^dt_.*')).$cleaned.$as_date AS '\0',
    (COLUMNS('ds_dia_duracao_ea|nu_mes_gestante|nu_idade')).$as_integer AS '\0',
    (COLUMNS(lambda c: NOT c.regexp_matches('^dt_|_duracao_|^nu_mes_|^nu_idade'))).$cleaned AS '\0'
FROM kept_raw
