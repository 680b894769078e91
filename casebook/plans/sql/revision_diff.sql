WITH stored AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM evento)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE nu_notificacao)))
), revised AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM revised_events)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE nu_notificacao)))
)
SELECT DISTINCT nu_notificacao, column_name, old_value, new_value
FROM stored JOIN revised USING (nu_notificacao, column_name)
WHERE old_value IS DISTINCT FROM new_value
