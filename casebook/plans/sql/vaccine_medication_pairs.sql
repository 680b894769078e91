WITH vaccinated AS (
    SELECT DISTINCT nu_notificacao, severe, ds_imuno.$label AS vaccine
    FROM vacina JOIN evento_cases USING (nu_notificacao)
    WHERE vaccine != ''
), pairs AS (
    SELECT vaccine, drug, count(*) AS casos, count(*) FILTER (severe) AS graves
    FROM vaccinated
    JOIN (SELECT DISTINCT nu_notificacao, ds_medicamento.$label AS drug FROM medicamento)
        USING (nu_notificacao)
    WHERE drug != ''
    GROUP BY ALL
), totals AS (
    SELECT vaccine, count(*) AS n, count(*) FILTER (severe) AS n_severe FROM vaccinated GROUP BY ALL
)
SELECT
    pairs.*,
    n - casos AS casos_without,
    n_severe - graves AS graves_without,
    (graves / casos) / (nullif(graves_without, 0) / casos_without) AS risk_ratio
FROM pairs JOIN totals USING (vaccine)
WHERE casos >= 3
