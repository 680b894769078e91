WITH states AS (
    SELECT
        nu_notificacao,
        changed_at,
        row_number() OVER (PARTITION BY nu_notificacao ORDER BY changed_at, update_id) AS step,
        change_type = 'delete' AS deleted,
        if(deleted, NULL, lower(ds_situacao_notificacao.$present.$cleaned.$trimmed)) AS status,
        NOT deleted AND ds_encerramento_grave.$cleaned.$says_yes AS severe
    FROM usable_updates
), islands AS (
    SELECT
        *,
        step - row_number() OVER (
            PARTITION BY nu_notificacao, deleted, status, severe ORDER BY step
        )
            AS island
    FROM states
)
SELECT
    nu_notificacao,
    (row_number() OVER in_order)::INTEGER AS version,
    status,
    severe,
    deleted,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER in_order AS valid_to,
    count(*) AS n_updates
FROM islands
GROUP BY nu_notificacao, deleted, status, severe, island
WINDOW in_order AS (PARTITION BY nu_notificacao ORDER BY min(step))
