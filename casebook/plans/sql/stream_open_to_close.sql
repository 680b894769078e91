WITH marks AS (
    SELECT nu_notificacao, changed_at, lower(ds_situacao_notificacao.$cleaned.$trimmed) AS status
    FROM usable_updates
    WHERE change_type != 'delete'
), openings AS (
    SELECT nu_notificacao, min(changed_at) AS opened_at
    FROM marks WHERE status = 'aberto' GROUP BY ALL
)
SELECT
    nu_notificacao,
    opened_at,
    min(changed_at) FILTER (status = 'encerrado' AND changed_at >= opened_at) AS closed_at,
    coalesce(closed_at, TIMESTAMP '2025-04-01') > opened_at + INTERVAL 720 HOUR AS overdue
FROM openings JOIN marks USING (nu_notificacao)
GROUP BY nu_notificacao, opened_at
