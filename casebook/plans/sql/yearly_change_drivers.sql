WITH counted AS (
    SELECT
        year(dt_notificacao.$cleaned.$as_date)::INTEGER AS ano,
        factor,
        lower((cell.$items)[1]) AS value,
        count(*) AS n,
        count(*) FILTER (ds_encerramento_grave.$cleaned.$says_yes) AS severe
    FROM kept_raw UNPIVOT INCLUDE NULLS (
        cell FOR factor IN (ds_imuno, ds_estrategia_imuno, ds_evento_adverso, no_estado_notificacao)
    )
    WHERE nu_notificacao IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY ano, factor) AS w, 100 * severe / n AS r FROM counted
), compared AS (
    SELECT
        coalesce(a.ano, b.ano + 1) AS ano,
        coalesce(a.factor, b.factor) AS factor,
        coalesce(a.value, b.value) AS value,
        coalesce(a.n, 0) AS casos,
        coalesce(a.severe, 0) AS graves,
        coalesce(b.n, 0) AS casos_before,
        coalesce(b.severe, 0) AS graves_before,
        (coalesce(a.w, 0) - coalesce(b.w, 0)) * list_avg([a.r, b.r]) AS mix,
        coalesce((a.r - b.r) * (a.w + b.w) / 2, 0) AS rate
    FROM shares a FULL JOIN shares b
        ON a.ano = b.ano + 1 AND a.factor = b.factor AND a.value IS NOT DISTINCT FROM b.value
)
SELECT
    * EXCLUDE (mix, rate),
    if(least(sum(casos) OVER whole, sum(casos_before) OVER whole) > 0, mix, NULL) AS mix_effect,
    if(least(sum(casos) OVER whole, sum(casos_before) OVER whole) > 0, rate, NULL) AS rate_effect
FROM compared
WHERE ano BETWEEN 2021 AND 2024
WINDOW whole AS (PARTITION BY ano)
