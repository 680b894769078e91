SELECT year(dt_notificacao)::INTEGER AS ano, count(*) AS volume_casos FROM kept_typed GROUP BY ALL
