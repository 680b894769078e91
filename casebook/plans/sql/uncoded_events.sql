WITH spelt AS (
    SELECT
        nu_notificacao.$cleaned AS nu_notificacao,
        dt_notificacao.$cleaned.$as_date AS day,
        lower(ds_reacao_ea.$cleaned).regexp_extract_all('\w+').array_to_string(' ') AS said,
        list_distinct([
            lower(item).regexp_extract_all('\w+').array_to_string(' ')
            FOR item IN ds_evento_adverso.$items IF item IS NOT NULL
        ]) AS coded
    FROM kept_raw
), vocabulary AS (
    SELECT event, count(*) AS n_coded
    FROM spelt, unnest(coded) listed(event)
    GROUP BY event
    HAVING count(day) > 0
)
SELECT nu_notificacao, event, n_coded
FROM spelt JOIN vocabulary ON contains(' ' || said || ' ', ' ' || event || ' ')
WHERE event NOT IN coded
