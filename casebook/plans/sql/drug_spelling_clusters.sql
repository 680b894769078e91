WITH RECURSIVE spellings AS (
    SELECT ds_medicamento.$label AS spelling, count(*) AS n_rows
    FROM medicamento
    WHERE spelling != ''
    GROUP BY ALL
), links AS (
    SELECT a.spelling AS one, b.spelling AS other
    FROM spellings a JOIN spellings b ON levenshtein(a.spelling, b.spelling) <= 1
), reached AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT
    one AS spelling,
    max(n_rows) FILTER (one = other) AS n_rows,
    first(other ORDER BY s.n_rows DESC, other) AS canonical,
    sum(s.n_rows)::BIGINT AS cluster_rows
FROM reached JOIN spellings s ON s.spelling = other
GROUP BY one
