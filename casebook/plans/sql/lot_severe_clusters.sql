WITH members AS (
    SELECT DISTINCT ds_imuno, ds_lote_imuno, nu_notificacao, severe, opened
    FROM vacina JOIN evento_cases USING (nu_notificacao)
), starts AS (
    SELECT DISTINCT ds_imuno, ds_lote_imuno, opened AS peak_start FROM members WHERE severe
)
SELECT
    ds_imuno,
    ds_lote_imuno,
    count(*) AS casos,
    count(*) FILTER (severe) AS graves,
    count(*) FILTER (severe AND opened - peak_start BETWEEN 0 AND 13) AS peak_graves,
    peak_start
FROM starts JOIN members USING (ds_imuno, ds_lote_imuno)
GROUP BY ds_imuno, ds_lote_imuno, peak_start
HAVING peak_graves >= 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY ds_imuno, ds_lote_imuno ORDER BY peak_graves DESC, peak_start
)
