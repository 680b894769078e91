SELECT
    column_name,
    cell.regexp_replace('[0-9]', '9', 'g').regexp_replace('\pL+', 'a', 'g') AS shape,
    sum(n)::BIGINT AS n_rows,
    first(cell ORDER BY n DESC, cell) AS example
FROM (SELECT column_name, cell, count(*) AS n FROM raw_cells GROUP BY ALL)
WHERE cell.$present IS NOT NULL AND column_name.regexp_matches('^(nu|co|dt)_|_duracao_')
GROUP BY ALL
