WITH links(child, cardinality) AS (
    VALUES ('vacina', '1:N'), ('medicamento', '1:N'), ('paciente', '1:1'), ('localidade', '1:1')
), keyed(owner, k) AS (
    SELECT 'evento', nu_notificacao FROM evento
    UNION ALL SELECT 'vacina', nu_notificacao FROM vacina
    UNION ALL SELECT 'medicamento', nu_notificacao FROM medicamento
    UNION ALL SELECT 'paciente', nu_notificacao FROM paciente
    UNION ALL SELECT 'localidade', nu_notificacao FROM localidade
), counts AS (
    SELECT
        child, cardinality, k,
        count(*) FILTER (owner = 'evento') AS parents,
        count(*) FILTER (owner = child) AS children
    FROM links LEFT JOIN keyed ON owner IN ('evento', child)
    GROUP BY ALL
)
SELECT
    child,
    cardinality,
    sum(if(k IS NULL, children, 0))::BIGINT AS null_key_rows,
    count(k) FILTER (parents = 0) AS orphan_keys,
    sum(if(k IS NOT NULL AND parents = 0, children, 0))::BIGINT AS orphan_rows,
    count(k) FILTER (children = 0) AS childless_keys,
    count(k) FILTER (parents > 0 AND children > 0) AS matched_keys,
    count(k) FILTER (parents * if(cardinality = '1:1', children, sign(children)) > 1) AS broken_keys
FROM counts
GROUP BY ALL
