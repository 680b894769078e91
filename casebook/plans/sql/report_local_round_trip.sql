SELECT ds_sexo, nu_idade, count(*) AS casos, count(nu_notificacao) AS casos_com_numero
FROM paciente
GROUP BY ALL
