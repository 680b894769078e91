WITH RECURSIVE traits AS (
    SELECT
        nullif(lower(nu_notificacao.$trimmed), '') AS number,
        dt_recebimento_notificacao AS received,
        year(dt_notificacao)::INTEGER AS ano,
        no_estado,
        ds_sexo,
        if(nu_idade BETWEEN 0 AND 120, least(nu_idade // 10 * 10, 80), NULL) AS age_band,
        no_municipio
    FROM kept_typed
), pools AS (
    SELECT 5 AS n_keys, * EXCLUDE (number, received), count(*) AS casos
    FROM (SELECT DISTINCT ON (number) * FROM traits ORDER BY ALL DESC NULLS LAST)
    WHERE number IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT
        n_keys - 1,
        if(n_keys > 1, ano, NULL),
        if(n_keys > 2, no_estado, NULL),
        if(n_keys > 3, ds_sexo, NULL),
        if(n_keys > 4, age_band, NULL),
        NULL,
        sum(casos)::BIGINT
    FROM pools
    WHERE casos < 5 AND n_keys > 0
    GROUP BY ALL
)
FROM pools WHERE casos >= 5 AND n_keys > 0
UNION ALL BY NAME
SELECT 0 AS n_keys, sum(casos)::BIGINT AS casos
FROM (SELECT casos FROM pools WHERE n_keys = 0 UNION ALL SELECT 1 FROM traits WHERE number IS NULL)
HAVING count(*) > 0
