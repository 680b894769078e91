SELECT 'evento' AS entity, * FROM kept_events
UNION ALL BY NAME
SELECT
    'vacina' AS entity, nu_notificacao, ds_nome_fabricante, ds_estrategia_imuno, dt_aplicacao_imuno,
    ds_relacao_imuno, ds_lote_imuno, ds_dose_imuno, ds_imuno, co_imuno
FROM kept_typed
UNION ALL BY NAME
SELECT
    'medicamento' AS entity, nu_notificacao, ds_medicamento_uso, ds_relacao_medicamento,
    ds_medicamento
FROM kept_typed
UNION ALL BY NAME
SELECT
    'paciente' AS entity, nu_notificacao, ds_sexo, nu_mes_gestante, ds_mulher_amamentando,
    ds_profissional_seguranca, ds_estrangeiro, st_comunidade_tradicional, ds_raca_cor_mae,
    ds_gestante,
    nu_idade, ds_raca_cor, ds_profissional_saude, ds_doencas_pre_existentes
FROM kept_typed
UNION ALL BY NAME
SELECT
    'localidade' AS entity, nu_notificacao, no_estado, no_municipio, no_mun_notificacao,
    no_estado_notificacao, ds_tipo_atendimento
FROM kept_typed
