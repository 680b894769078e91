WITH years AS (
    SELECT
        ano,
        count(*) FILTER (at_first AND at_last) AS n_both,
        count(*) FILTER (at_first AND NOT at_last) AS n_first_only,
        count(*) FILTER (NOT at_first AND at_last) AS n_closure_only,
        count(*) FILTER (NOT at_first AND NOT at_last) AS n_neither,
        avg((at_first = at_last)::INTEGER) AS agreement,
        avg(at_first::INTEGER) AS p,
        avg(at_last::INTEGER) AS q,
        p * q + (1 - p) * (1 - q) AS e
    FROM (
        SELECT
            year(dt_notificacao)::INTEGER AS ano,
            ds_class_gravidade_ea.$label = 'grave' AS at_first,
            ds_encerramento_grave.$says_yes AS at_last
        FROM evento
        WHERE ds_encerramento_grave IS NOT NULL
            AND ds_class_gravidade_ea.$label IN ('grave', 'nao grave')
    )
    GROUP BY ano
)
SELECT * EXCLUDE (p, q, e), (agreement - e) / nullif(1 - e, 0) AS kappa FROM years
