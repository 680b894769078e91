SELECT
    ['age_sex', 'age', 'sex', 'total'][grouping(age_band, ds_sexo) + 1] AS level,
    age_band,
    ds_sexo,
    count(DISTINCT nu_notificacao) AS casos,
    count(DISTINCT nu_notificacao) FILTER (severe) AS graves,
    100 * graves / casos AS percentual_grave
FROM (
    SELECT *, if(nu_idade BETWEEN 0 AND 120, least(nu_idade // 10 * 10, 80), NULL) AS age_band
    FROM paciente
) JOIN evento_cases USING (nu_notificacao)
GROUP BY CUBE (age_band, ds_sexo)
HAVING casos > 0
