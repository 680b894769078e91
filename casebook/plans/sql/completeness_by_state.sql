SELECT
    state AS no_estado_notificacao,
    ano,
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (cell.$trimmed != '') AS n_filled,
    100 * n_filled / n_rows AS percent_filled
FROM (
    SELECT no_estado_notificacao AS state, year(dt_notificacao.$as_date)::INTEGER AS ano, *
    FROM kept_text
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (state, ano))))
GROUP BY state, ano, column_name
