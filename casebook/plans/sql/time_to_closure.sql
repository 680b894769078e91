WITH durations AS (
    SELECT
        year(opened)::INTEGER AS ano,
        coalesce(closed <= DATE '2025-03-31', false) AS is_closed,
        (if(is_closed, closed, DATE '2025-03-31') - opened)::INTEGER AS lasted
    FROM evento_cases
    WHERE ano BETWEEN 2021 AND 2024 AND (closed IS NULL OR closed >= opened)
)
SELECT
    ano,
    dias,
    count(*) AS n_at_risk,
    count(*) FILTER (is_closed AND lasted = dias) AS n_closed,
    product(1 - n_closed / n_at_risk) OVER (PARTITION BY ano ORDER BY dias) AS still_open
FROM (SELECT DISTINCT ano, lasted AS dias FROM durations WHERE is_closed) JOIN durations USING (ano)
WHERE lasted >= dias
GROUP BY ano, dias
