SELECT
    t.no_estado,
    t.no_municipio,
    n_rows,
    municipio_id,
    o.no_municipio AS official_name,
    levenshtein(t.town, o.town)::INTEGER AS distance
FROM typed_towns t LEFT JOIN official_towns o
    ON t.state = o.state AND levenshtein(t.town, o.town) <= 2
QUALIFY row_number() OVER (
    PARTITION BY t.no_estado, t.no_municipio ORDER BY distance, municipio_id
) = 1
