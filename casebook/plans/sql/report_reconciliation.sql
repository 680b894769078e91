WITH fates AS (
    SELECT
        CASE
            WHEN nu_notificacao.$is_corrupt THEN 'corrupt_key'
            WHEN dt_notificacao.$present IS NULL THEN 'no_date'
            WHEN dt_notificacao.$cleaned.$as_date IS NULL THEN 'bad_date'
            WHEN year(dt_notificacao.$cleaned.$as_date) NOT BETWEEN 2021 AND 2024
                THEN 'outside_years'
            WHEN nu_notificacao.$present IS NULL THEN 'null_key'
            ELSE 'counted'
        END AS found
    FROM flat_register
)
SELECT fate, count(found) AS n_rows
FROM unnest(['corrupt_key', 'no_date', 'bad_date', 'outside_years', 'null_key', 'counted']) t(fate)
LEFT JOIN fates ON found = fate
GROUP BY ALL
