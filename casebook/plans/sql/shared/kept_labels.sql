SELECT year(dt_notificacao.$as_date)::INTEGER AS ano, column_name, label
FROM kept_text UNPIVOT (label FOR column_name IN (
    ds_situacao_notificacao, ds_atendimento_medico, ds_evolucao_caso, ds_casualidade, ds_conduta,
    ds_diagnostico, ds_encerramento_grave, ds_tipo_encerramento, ds_class_gravidade_ea,
    ds_medicamento_uso, ds_sexo, ds_mulher_amamentando, ds_profissional_seguranca, ds_estrangeiro,
    st_comunidade_tradicional, ds_raca_cor_mae, ds_gestante, ds_raca_cor, ds_profissional_saude,
    no_estado, no_municipio, no_mun_notificacao, no_estado_notificacao, ds_tipo_atendimento
))
