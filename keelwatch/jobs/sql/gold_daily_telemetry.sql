WITH all_readings AS (FROM telemetry),
stored AS (
    WITH telemetry AS (FROM all_readings WHERE recebido_em < TIMESTAMPTZ '2025-06-27 12:00:00Z')
    SELECT *, 1 AS execucao FROM {{daily_means}}
),
offered AS (SELECT *, 2 AS execucao FROM {{daily_means}})
SELECT * EXCLUDE (leituras) FROM {{merged_days}}
