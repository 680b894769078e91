WITH RECURSIVE ids AS (
    SELECT state, town, min(municipio_id) AS id FROM official_towns GROUP BY ALL
), visits AS (
    SELECT DISTINCT nu_notificacao, home.id AS home, office.id AS office
    FROM (SELECT nu_notificacao, lower((COLUMNS('^no_.*')).$cleaned.$trimmed) AS '\0' FROM localidade)
    JOIN ids home ON home.state = no_estado AND home.town = no_municipio
    JOIN ids office ON office.state = no_estado_notificacao AND office.town = no_mun_notificacao
    WHERE nu_notificacao IS NOT NULL
), counted AS (
    SELECT
        municipio_id,
        (SELECT count(*) FROM visits WHERE home = municipio_id) AS n_home,
        (SELECT count(*) FROM visits WHERE office = municipio_id) AS n_office,
        (
            SELECT office FROM visits WHERE home = municipio_id AND office != home
            GROUP BY office ORDER BY count(*) DESC, office LIMIT 1
        ) AS destination
    FROM municipios
), towns AS (
    SELECT own.* EXCLUDE (destination), busier.municipio_id AS parent_id
    FROM counted own LEFT JOIN counted busier
        ON busier.municipio_id = own.destination AND busier.n_office > own.n_office
), climbs AS (
    SELECT municipio_id, municipio_id AS centre_id, parent_id AS next, 0 AS depth FROM towns
    UNION ALL
    SELECT climbs.municipio_id, next, parent_id, depth + 1
    FROM climbs JOIN towns ON towns.municipio_id = next
)
SELECT * EXCLUDE (next), (sum(n_home) OVER (PARTITION BY centre_id))::BIGINT AS catchment_visits
FROM towns JOIN climbs USING (municipio_id)
WHERE next IS NULL
