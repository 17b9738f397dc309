SELECT max(arrival) AS arrival
FROM (SELECT recebido_em AS arrival FROM telemetry UNION ALL SELECT data_abertura FROM work_orders)
