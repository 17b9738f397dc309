SELECT equipamento_tag, count(*) FILTER (ended IS NULL) AS backlog,
       avg(if(tipo = 'CORRETIVA', horas_indisponivel, NULL)) AS mttr
FROM {{order_lifetimes}}
GROUP BY ALL
