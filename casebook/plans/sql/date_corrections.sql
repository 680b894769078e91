WITH written AS (
    SELECT
        column_name,
        unnest(if(
            cell.regexp_matches(';|^ *[0-9]+:'),
            [trim(piece.regexp_replace('^ *[0-9]+:', ''), ' ') FOR piece IN cell.string_split(';')],
            [cell]
        )) AS cell
    FROM kept_cells
    WHERE column_name ^@ 'dt_'
), spellings AS (
    SELECT
        column_name,
        cell AS spelling,
        cell.$cleaned.$as_date AS loaded_as,
        count(*) AS n_rows,
        cell.regexp_extract_all('[0-9]+')[:3] AS numbers
    FROM written
    WHERE cell.regexp_full_match(' *\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}([ T][0-9:]+)? *')
    GROUP BY column_name, cell
)
SELECT
    column_name,
    spelling,
    loaded_as,
    try(make_date(ymd[1] + if(ymd[1] < 100, 2000, 0), ymd[2], ymd[3])) AS recovered,
    n_rows
FROM (
    SELECT *, if(length(numbers[1]) = 4, numbers, list_reverse(numbers))::INTEGER[] AS ymd
    FROM spellings
)
WHERE recovered IS NOT NULL AND recovered IS DISTINCT FROM loaded_as
