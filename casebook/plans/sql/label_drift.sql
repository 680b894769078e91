WITH shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY ano, column_name) AS share
    FROM kept_labels
    GROUP BY ano, column_name, label
), compared AS (
    SELECT column_name, ano, label, coalesce(a.share, 0) AS p, coalesce(b.share, 0) AS q
    FROM shares a
    FULL JOIN (SELECT * REPLACE (ano + 1 AS ano) FROM shares) b USING (column_name, ano, label)
)
SELECT
    column_name,
    ano,
    (sum(p * log2(nullif(p, 0))) + sum(q * log2(nullif(q, 0)))) / 2
        - sum((p + q) / 2 * log2((p + q) / 2)) AS divergence,
    if(max(q) > 0, first(label ORDER BY abs(p - q) DESC, label), NULL) AS top_mover,
    if(max(q) > 0, first(100 * (p - q) ORDER BY abs(p - q) DESC, label), NULL) AS change_points
FROM compared
WHERE ano IS NOT NULL
GROUP BY ALL
HAVING max(p) > 0
