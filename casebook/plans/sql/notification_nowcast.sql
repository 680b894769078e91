WITH spans AS (
    SELECT
        min(dt_recebimento_notificacao) - min(dt_notificacao) AS delay,
        DATE '2025-03-31' - min(dt_notificacao) AS age
    FROM evento
    WHERE nu_notificacao IS NOT NULL
    GROUP BY nu_notificacao
    HAVING delay BETWEEN 0 AND age AND age < 365
), hazards AS (
    SELECT lag, count(*) FILTER (age = lag) AS casos, avg((delay = lag)::INTEGER) AS hazard
    FROM range(365) t(lag) LEFT JOIN spans ON lag BETWEEN delay AND age
    GROUP BY lag
)
SELECT
    DATE '2025-03-31' - h.lag::INTEGER AS dia,
    h.casos,
    coalesce(product(1 - longer.hazard), 1) AS completeness,
    h.casos / nullif(completeness, 0) AS expected_casos
FROM hazards h LEFT JOIN hazards longer ON longer.lag > h.lag
GROUP BY h.lag, h.casos
