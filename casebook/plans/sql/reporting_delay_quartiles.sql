SELECT
    ds_imuno,
    count(*) FILTER (delay >= 0) AS n_doses,
    count(*) FILTER (delay < 0) AS n_negative,
    quantile_cont(delay, 0.25) FILTER (delay >= 0) AS q1,
    quantile_cont(delay, 0.5) FILTER (delay >= 0) AS median,
    quantile_cont(delay, 0.75) FILTER (delay >= 0) AS q3
FROM (
    SELECT DISTINCT nu_notificacao, ds_imuno, opened - dt_aplicacao_imuno AS delay
    FROM vacina JOIN evento_cases USING (nu_notificacao)
)
WHERE delay IS NOT NULL
GROUP BY ALL
