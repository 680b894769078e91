WITH RECURSIVE baskets AS (
    SELECT reactions, count(*) AS n FROM named_sets WHERE len(reactions) > 0 GROUP BY ALL
), subsets AS (
    SELECT reactions, n, []::VARCHAR[] AS chosen FROM baskets
    UNION ALL
    SELECT reactions, n, list_append(chosen, item)
    FROM (SELECT *, unnest(reactions) AS item FROM subsets)
    WHERE len(chosen) = 0 OR item > chosen[-1]
)
SELECT
    array_to_string(chosen, ';') AS events,
    len(chosen)::INTEGER AS n_events,
    sum(n)::BIGINT AS casos,
    casos / total AS support
FROM subsets, (SELECT sum(n)::BIGINT AS total FROM baskets)
WHERE len(chosen) > 0
GROUP BY chosen, total
HAVING casos >= 2 AND 1000 * casos >= total
