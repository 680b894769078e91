FROM vacina ANTI JOIN last_updates USING (nu_notificacao)
UNION ALL
SELECT
    nu_notificacao,
    unnest(ds_nome_fabricante.$present.$items),
    unnest(ds_estrategia_imuno.$present.$items),
    unnest([given.$as_date FOR given IN dt_aplicacao_imuno.$present.$items]),
    unnest(ds_relacao_imuno.$present.$items),
    unnest(ds_lote_imuno.$present.$items),
    unnest(ds_dose_imuno.$present.$items),
    unnest(ds_imuno.$present.$items),
    unnest(co_imuno.$present.$items)
FROM last_updates
WHERE change_type != 'delete'
