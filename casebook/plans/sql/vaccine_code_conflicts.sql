SELECT
    *,
    first(other_name) OVER (PARTITION BY co_imuno ORDER BY n_rows DESC, other_name) AS usual_name,
    max(n_rows) OVER (PARTITION BY co_imuno) AS usual_rows
FROM (SELECT co_imuno, ds_imuno.$label AS other_name, count(*) AS n_rows FROM vacina GROUP BY ALL)
WHERE co_imuno IS NOT NULL AND other_name IS NOT NULL
QUALIFY other_name != usual_name
