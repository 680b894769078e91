WITH rules AS (
    SELECT
        nu_notificacao.$cleaned AS nu_notificacao,
        dt_recebimento_notificacao.$cleaned.$as_date < notified AS received_before_notified,
        dt_encerramento.$cleaned.$as_date < notified AS closed_before_notified,
        list_max([given.$as_date FOR given IN dt_aplicacao_imuno.$items]) > notified
            AS dose_after_notified,
        nu_idade.$as_integer NOT BETWEEN 0 AND 120 AS age_out_of_range,
        nu_mes_gestante.$as_integer NOT BETWEEN 1 AND 9 AS month_out_of_range,
        lower(ds_sexo.$cleaned.$trimmed) = 'masculino'
            AND lower(ds_gestante.$cleaned.$trimmed) = 'sim'
            AS pregnant_male
    FROM (SELECT *, dt_notificacao.$cleaned.$as_date AS notified FROM kept_raw)
)
SELECT nu_notificacao, rule
FROM rules UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE nu_notificacao)))
WHERE is_broken
