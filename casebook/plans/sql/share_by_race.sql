SELECT ds_raca_cor, count(*) AS casos, 100 * casos / (SELECT count(*) FROM paciente) AS percentual
FROM paciente
GROUP BY ds_raca_cor
