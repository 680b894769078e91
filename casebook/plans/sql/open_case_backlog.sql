SELECT
    dia::DATE AS dia,
    count(*) FILTER (opened = dia) AS n_opened,
    count(*) FILTER (closed = dia) AS n_closed,
    count(opened) FILTER (closed IS NULL OR closed > dia) AS n_open,
    count(*) FILTER ((closed IS NULL OR closed > dia) AND dia::DATE - opened > 60) AS n_overdue
FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(dia)
LEFT JOIN evento_cases ON dia BETWEEN opened AND coalesce(closed, DATE '2025-01-01')
GROUP BY ALL
