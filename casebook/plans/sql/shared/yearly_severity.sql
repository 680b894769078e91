WITH counted AS (
    SELECT
        year(dt_notificacao)::INTEGER AS ano,
        ds_encerramento_grave.$says_yes AS severe,
        count(nu_notificacao) AS n
    FROM kept_typed
    WHERE ano BETWEEN 2021 AND 2024
    GROUP BY ALL
)
SELECT
    ano,
    max(n) FILTER (severe) AS grave,
    max(n) FILTER (NOT severe) AS nao_grave,
    100 * grave / nullif(grave + nao_grave, 0) AS percentual_grave
FROM counted
GROUP BY ano
