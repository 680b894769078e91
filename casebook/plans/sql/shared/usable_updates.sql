SELECT DISTINCT * REPLACE (nu_notificacao.$cleaned AS nu_notificacao)
FROM register_updates
WHERE nu_notificacao.$present IS NOT NULL AND NOT nu_notificacao.$is_corrupt
