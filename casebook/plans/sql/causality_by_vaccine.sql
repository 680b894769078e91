WITH findings AS (
    SELECT nu_notificacao, min(code[1]) FILTER (code SIMILAR TO '[a-d][0-9]*') AS class
    FROM (SELECT nu_notificacao, ds_casualidade.$label.split_part(' ', 1) AS code FROM evento)
    GROUP BY ALL
)
SELECT
    vaccine,
    count(*) AS graves,
    count(*) FILTER (class = 'a') AS consistent,
    count(*) FILTER (class = 'b') AS indeterminate,
    count(*) FILTER (class = 'c') AS coincidental,
    count(*) FILTER (class = 'd') AS unclassifiable,
    graves - count(class) AS unassessed,
    100 * consistent / nullif(count(class), 0) AS percent_consistent
FROM (SELECT DISTINCT nu_notificacao, nullif(ds_imuno.$label, '') AS vaccine FROM vacina)
JOIN evento_cases USING (nu_notificacao)
JOIN findings USING (nu_notificacao)
WHERE severe
GROUP BY vaccine
