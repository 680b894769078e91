SELECT * FROM flat_register WHERE false
UNION ALL BY NAME
SELECT
    (COLUMNS(* EXCLUDE (ds_dia_duracao_ea, nu_mes_gestante, nu_idade))).$present.$cleaned AS '\0',
    (COLUMNS('ds_dia_duracao_ea|nu_mes_gestante|nu_idade')).$present AS '\0'
FROM flat_register
