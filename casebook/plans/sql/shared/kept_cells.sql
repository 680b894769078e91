-- The values of the rows without a corrupt key, as written and as cleaned.
SELECT column_name, cell, cell.$cleaned AS cleaned
FROM raw_cells
WHERE NOT raw_key.$is_corrupt AND cell.$present IS NOT NULL
