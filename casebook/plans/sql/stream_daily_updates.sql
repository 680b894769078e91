SELECT
    changed_at::DATE AS dia,
    no_estado_notificacao.$present.$cleaned AS no_estado_notificacao,
    count(*) FILTER (NOT late AND change_type != 'delete') AS n_upserts,
    count(*) FILTER (NOT late AND change_type = 'delete') AS n_deletes,
    count(*) FILTER (late) AS n_late
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 168 HOUR AS late FROM register_updates)
GROUP BY 1, 2
