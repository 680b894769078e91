-- Reads the header as ASCII: DuckDB cannot decode Latin-1.
WITH headers AS (
    SELECT
        (payload::VARCHAR).regexp_extract('^(.*?)(\\x0A|\\x0D|\z)', 1) AS header,
        count(*) AS n_files,
        min(received_at) AS first_received,
        max(received_at) AS last_received
    FROM register_files
    WHERE octet_length(payload) > 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (found, wanted),
    list_sort([n FOR n IN wanted IF n NOT IN found]) AS missing_columns,
    list_sort(list_distinct([n FOR n IN found IF n NOT IN wanted])) AS extra_columns,
    [list_position(found, n) FOR n IN wanted IF n IN found]
        != list_sort([list_position(found, n) FOR n IN wanted IF n IN found]) AS reordered
FROM
    (SELECT *, header.string_split('|') AS found FROM headers),
    (SELECT list(column_name ORDER BY position) AS wanted FROM register_columns)
