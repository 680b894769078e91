SELECT
    ano,
    vaccine,
    (row_number() OVER (PARTITION BY ano, vaccine ORDER BY count(*) DESC, event))::INTEGER
        AS position,
    event,
    count(*) AS casos
FROM named_sets, unnest(vaccines) v(vaccine), unnest(reactions) r(event)
WHERE ano BETWEEN 2021 AND 2024
GROUP BY ano, vaccine, event
QUALIFY position <= 5
