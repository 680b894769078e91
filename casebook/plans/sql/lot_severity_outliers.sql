WITH members AS (
    SELECT DISTINCT ds_imuno, ds_lote_imuno AS lot, nu_notificacao, severe::INTEGER AS hit
    FROM vacina JOIN evento_cases USING (nu_notificacao)
    WHERE lot IS NOT NULL
)
SELECT
    ds_imuno,
    ds_lote_imuno,
    count(*) FILTER (lot = ds_lote_imuno) AS casos,
    count(*) FILTER (lot = ds_lote_imuno AND hit = 1) AS graves,
    casos * avg(hit) FILTER (lot != ds_lote_imuno) AS expected_graves,
    (graves - expected_graves) / casos / nullif(
        sqrt(avg(hit) * (1 - avg(hit)) * (1 / casos + 1 / nullif(count(*) - casos, 0))), 0
    ) AS z_score,
    coalesce(z_score > 3.09, false) AS is_outlier
FROM (SELECT DISTINCT ds_imuno, lot AS ds_lote_imuno FROM members) JOIN members USING (ds_imuno)
GROUP BY ds_imuno, ds_lote_imuno
HAVING casos >= 10
