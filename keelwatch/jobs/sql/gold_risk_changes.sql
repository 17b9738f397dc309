WITH all_readings AS (FROM telemetry), all_orders AS (FROM work_orders),
day_before AS (SELECT arrival - INTERVAL 1 DAY FROM {{latest_arrival}}),
yesterday AS (
    WITH telemetry AS (FROM all_readings WHERE recebido_em <= (FROM day_before)),
    work_orders AS (FROM all_orders WHERE data_abertura <= (FROM day_before))
    SELECT tag, risco AS risco_anterior, health_score AS score_anterior FROM {{scored_machines}}
)
SELECT tag, unidade, risco_anterior, risco, score_anterior, health_score, principal_sinal
FROM {{scored_machines}} JOIN yesterday USING (tag)
WHERE risco != risco_anterior
