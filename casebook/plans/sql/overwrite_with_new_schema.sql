SELECT
    (COLUMNS([
        'nu_notificacao', 'dt_notificacao', 'dt_recebimento_notificacao', 'ds_situacao_notificacao',
        'dt_desfecho', 'ds_atendimento_medico', 'dt_investigacao', 'ds_evolucao_caso',
        'ds_evento_adverso', 'ds_casualidade', 'ds_conduta', 'ds_diagnostico', 'dt_encerramento',
        'ds_encerramento_grave', 'ds_tipo_encerramento', 'ds_class_gravidade_ea', 'ds_reacao_ea'
    ])).$cleaned AS '\0',
    ds_dia_duracao_ea
FROM kept_raw
