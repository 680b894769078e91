WITH decided AS (
    SELECT
        nu_idade.$as_integer AS years,
        if(years BETWEEN 0 AND 120, least(years // 10, 8), -1) AS band,
        ds_encerramento_grave.$cleaned.$says_yes AS severe,
        ds_doencas_pre_existentes.$item_set AS conditions
    FROM kept_raw
    WHERE ds_encerramento_grave IS NOT NULL
), strata AS (
    SELECT
        condition,
        count(*) FILTER (condition IN conditions) AS n1,
        count(*) FILTER (condition IN conditions AND severe) AS a,
        count(*) FILTER (len(conditions) = 0) AS n0,
        count(*) FILTER (len(conditions) = 0 AND severe) AS c
    FROM (SELECT DISTINCT unnest(conditions) AS condition FROM decided), decided
    GROUP BY condition, band
    HAVING n1 > 0
)
SELECT
    condition,
    sum(n1)::BIGINT AS casos,
    sum(a)::BIGINT AS graves,
    100 * graves / casos AS percentual_grave,
    sum(a * n0 / (n0 + n1)) / nullif(sum(c * n1 / (n0 + n1)), 0) AS adjusted_risk_ratio
FROM strata
GROUP BY condition
