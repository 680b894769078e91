WITH weeks AS (
    SELECT
        no_estado_notificacao,
        date_trunc('week', opened)::DATE AS week_start,
        count(DISTINCT nu_notificacao) AS casos
    FROM localidade JOIN evento_cases USING (nu_notificacao)
    WHERE no_estado_notificacao IS NOT NULL AND opened IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, coalesce(sum(b.casos), 0) / 8 AS baseline,
    w.casos >= 5 AND w.casos > 2 * baseline AS is_spike
FROM weeks w
LEFT JOIN weeks b
    ON b.no_estado_notificacao = w.no_estado_notificacao
    AND w.week_start - b.week_start BETWEEN 7 AND 56
GROUP BY w.no_estado_notificacao, w.week_start, w.casos
