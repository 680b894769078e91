WITH doses AS (
    SELECT
        nu_notificacao,
        list(
            struct_pack(dt_aplicacao_imuno, ds_imuno, ds_lote_imuno, ds_dose_imuno)
            ORDER BY dt_aplicacao_imuno NULLS FIRST, ds_imuno NULLS FIRST,
                ds_lote_imuno NULLS FIRST, ds_dose_imuno NULLS FIRST
        ) AS vacinas
    FROM (
        SELECT DISTINCT nu_notificacao, dt_aplicacao_imuno, ds_imuno, ds_lote_imuno, ds_dose_imuno
        FROM vacina
    )
    GROUP BY ALL
), drugs AS (
    SELECT nu_notificacao, list_sort(list_distinct(list(ds_medicamento))) AS medicamentos
    FROM medicamento
    GROUP BY ALL
)
SELECT
    nu_notificacao,
    opened AS dt_notificacao,
    severe,
    coalesce(vacinas, []) AS vacinas,
    coalesce(medicamentos, []) AS medicamentos
FROM evento_cases LEFT JOIN doses USING (nu_notificacao) LEFT JOIN drugs USING (nu_notificacao)
