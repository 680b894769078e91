SELECT *, lower(no_estado.$cleaned.$trimmed) AS state, lower(no_municipio.$cleaned.$trimmed) AS town
FROM municipios
