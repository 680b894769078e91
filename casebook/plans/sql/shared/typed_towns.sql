SELECT *, lower(no_estado.$cleaned.$trimmed) AS state, lower(no_municipio.$cleaned.$trimmed) AS town
FROM (SELECT no_estado, no_municipio, count(*) AS n_rows FROM localidade GROUP BY ALL)
