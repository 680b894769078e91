WITH months AS (
    SELECT last_day(unnest(generate_series(first, last, INTERVAL 1 MONTH))) AS month_end
    FROM (SELECT date_trunc('month', min(changed_at)), max(changed_at) FROM usable_updates)
        span(first, last)
)
SELECT
    month_end,
    count(nu_notificacao) AS casos,
    count(*) FILTER (status = 'encerrado') AS encerrados,
    count(*) FILTER (severe) AS graves,
    100 * graves / nullif(casos, 0) AS percentual_grave
FROM months
LEFT JOIN (FROM status_periods WHERE NOT deleted)
    ON valid_from::DATE <= month_end AND coalesce(valid_to::DATE > month_end, true)
GROUP BY month_end
