SELECT unidade, status, count(*) AS ordens, avg(horas_indisponivel) AS media_horas
FROM work_orders
WHERE data_abertura > TIMESTAMPTZ '2022-06-30 18:00:00Z'
GROUP BY ALL
