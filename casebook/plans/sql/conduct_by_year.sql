WITH cells AS (
    SELECT year(dt_notificacao)::INTEGER AS ano, ds_conduta, count(nu_notificacao) AS casos
    FROM kept_typed
    WHERE ano BETWEEN 2021 AND 2024
    GROUP BY ALL
)
SELECT y.ano, c.ds_conduta, max(c.casos) FILTER (c.ano = y.ano) AS casos
FROM (SELECT DISTINCT ano FROM cells) y, cells c
GROUP BY ALL
