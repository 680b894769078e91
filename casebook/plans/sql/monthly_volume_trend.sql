WITH months AS (
    SELECT
        mes::DATE AS mes,
        count(*) FILTER (date_diff('month', dt_notificacao, mes) = 0) AS casos,
        count(*) FILTER (date_diff('month', dt_notificacao, mes) BETWEEN 0 AND 2) / 3
            AS moving_mean,
        count(*) FILTER (date_diff('month', dt_notificacao, mes) = 12) AS earlier,
        count(*) FILTER (year(dt_notificacao) >= 2021) AS running_total
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(mes)
    LEFT JOIN evento ON dt_notificacao <= last_day(mes)
    GROUP BY ALL
)
SELECT mes, casos, moving_mean, 100 * (casos - earlier) / nullif(earlier, 0) AS change_percent,
    running_total
FROM months
