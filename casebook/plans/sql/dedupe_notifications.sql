SELECT *, count(*) OVER (PARTITION BY nu_notificacao) AS n_rows
FROM kept_events e
WHERE nu_notificacao IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY nu_notificacao
    ORDER BY dt_recebimento_notificacao DESC, dt_encerramento DESC, dt_investigacao DESC, e
)
