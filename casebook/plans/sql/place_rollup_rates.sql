WITH chosen AS (
    SELECT state, town, min(municipio_id) AS municipio_id FROM official_towns GROUP BY ALL
), counts AS (
    SELECT municipio_id, sum(n_rows) AS n
    FROM typed_towns JOIN chosen USING (state, town) GROUP BY ALL
)
SELECT
    CASE grouping(no_estado, municipio_id) WHEN 0 THEN 'municipio' WHEN 1
        THEN 'estado' ELSE 'total' END
        AS level,
    no_estado,
    municipio_id,
    coalesce(sum(n), 0)::BIGINT AS casos,
    sum(nu_populacao)::BIGINT AS populacao,
    100000 * casos / nullif(populacao, 0) AS per_100k
FROM municipios LEFT JOIN counts USING (municipio_id)
GROUP BY ROLLUP (no_estado, municipio_id)
