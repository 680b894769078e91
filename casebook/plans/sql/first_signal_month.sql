WITH counted AS (
    SELECT mes AS notified, vaccines, reactions, count(*) AS n
    FROM named_sets
    WHERE mes IS NOT NULL AND len(vaccines) > 0 AND len(reactions) > 0
    GROUP BY ALL
), reached AS (
    SELECT vaccine, event, notified AS since
    FROM counted, unnest(vaccines) v(vaccine), unnest(reactions) r(event)
    GROUP BY vaccine, event, notified
    QUALIFY sum(sum(n)) OVER (PARTITION BY vaccine, event ORDER BY notified) >= 3
), tested AS (
    SELECT DISTINCT vaccine, event, mes
    FROM reached JOIN (SELECT DISTINCT notified AS mes FROM counted) ON mes >= since
), cells AS (
    SELECT
        vaccine,
        event,
        mes,
        sum(n) FILTER (vaccine IN vaccines AND event IN reactions) AS a,
        sum(n) FILTER (vaccine IN vaccines AND event NOT IN reactions) AS b,
        sum(n) FILTER (vaccine NOT IN vaccines AND event IN reactions) AS c,
        sum(n) FILTER (vaccine NOT IN vaccines AND event NOT IN reactions) AS d,
        coalesce(ln(a * d / (b * c)) > 1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d), false) AS alarm
    FROM tested JOIN counted ON notified <= mes
    GROUP BY vaccine, event, mes
)
SELECT
    vaccine,
    event,
    min(mes) FILTER (alarm) AS first_month,
    (arg_min(a, mes) FILTER (alarm))::BIGINT AS rows_by_then,
    count(*) AS n_tests,
    count(*) FILTER (alarm) AS n_signals,
    arg_max(alarm, mes) AS still_signal
FROM cells
GROUP BY ALL
HAVING n_signals > 0
