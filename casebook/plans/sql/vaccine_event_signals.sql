WITH counted AS (
    SELECT vaccines, reactions, count(*) AS n
    FROM named_sets
    WHERE len(vaccines) > 0 AND len(reactions) > 0
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT vaccine, event
    FROM counted, unnest(vaccines) v(vaccine), unnest(reactions) r(event)
), cells AS (
    SELECT
        vaccine,
        event,
        sum(if(vaccine IN vaccines AND event IN reactions, n, 0))::BIGINT AS a,
        sum(if(vaccine IN vaccines AND event NOT IN reactions, n, 0))::BIGINT AS b,
        sum(if(vaccine NOT IN vaccines AND event IN reactions, n, 0))::BIGINT AS c,
        sum(if(vaccine NOT IN vaccines AND event NOT IN reactions, n, 0))::BIGINT AS d
    FROM pairs, counted
    GROUP BY ALL
)
SELECT
    *,
    (a / (a + b)) / (nullif(c, 0) / (c + d)) AS prr,
    (a * nullif(d, 0)) / nullif(b * c, 0) AS ror,
    ror * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_low,
    coalesce(ror_low > 1, false) AS is_signal
FROM cells
WHERE a >= 3
