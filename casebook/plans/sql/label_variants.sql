SELECT *, first(label) OVER alike AS usual_label, first(n_rows) OVER alike AS usual_rows
FROM (SELECT column_name, label, count(*) AS n_rows FROM kept_labels GROUP BY ALL)
WINDOW alike AS (PARTITION BY column_name, lower(label.$trimmed) ORDER BY n_rows DESC, label)
QUALIFY label != usual_label
