WITH doses AS (
    SELECT
        nu_notificacao.$cleaned AS nu_notificacao,
        list_zip(
            ds_nome_fabricante.$items, ds_estrategia_imuno.$items, dt_aplicacao_imuno.$items,
            ds_relacao_imuno.$items, ds_lote_imuno.$items, ds_dose_imuno.$items, ds_imuno.$items,
            co_imuno.$items
        ) AS listed
    FROM kept_raw
), drugs AS (
    SELECT
        nu_notificacao.$cleaned AS nu_notificacao,
        list_zip(ds_relacao_medicamento.$items, ds_medicamento.$items) AS listed
    FROM kept_raw
)
SELECT
    'vacina' AS entity, nu_notificacao, place::INTEGER AS position, item[1] AS ds_nome_fabricante,
    item[2] AS ds_estrategia_imuno, (item[3]).$as_date AS dt_aplicacao_imuno,
    item[4] AS ds_relacao_imuno, item[5] AS ds_lote_imuno, item[6] AS ds_dose_imuno,
    item[7] AS ds_imuno, item[8] AS co_imuno
FROM (
    SELECT nu_notificacao, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
    FROM doses
)
UNION ALL BY NAME
SELECT
    'medicamento' AS entity, nu_notificacao, place::INTEGER AS position,
    item[1] AS ds_relacao_medicamento, item[2] AS ds_medicamento
FROM (
    SELECT nu_notificacao, unnest(listed) AS item, generate_subscripts(listed, 1) AS place
    FROM drugs
)
