FROM evento ANTI JOIN last_updates USING (nu_notificacao)
UNION ALL BY NAME
FROM revised_events
