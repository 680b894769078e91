SELECT
    column_name,
    cell.$cleaned AS cleaned_value,
    count(*) AS n_spellings,
    sum(n)::BIGINT AS n_rows,
    first(cell ORDER BY n DESC, cell) AS top_spelling
FROM (SELECT column_name, cell, count(*) AS n FROM raw_cells GROUP BY ALL)
WHERE cell.$present IS NOT NULL
GROUP BY ALL
HAVING n_spellings > 1
