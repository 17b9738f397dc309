WITH all_readings AS (FROM telemetry),
second_version AS (
    WITH stored AS (
        WITH telemetry AS (FROM all_readings WHERE recebido_em < TIMESTAMPTZ '2025-06-20 06:00:00Z')
        SELECT *, 1 AS versao FROM {{daily_means}}
    ),
    offered AS (
        WITH telemetry AS (FROM all_readings WHERE recebido_em < TIMESTAMPTZ '2025-06-27 12:00:00Z')
        SELECT *, 2 AS versao FROM {{daily_means}}
    )
    FROM {{merged_days}}
),
stored AS (FROM second_version),
offered AS (SELECT *, 3 AS versao FROM {{daily_means}})
SELECT * EXCLUDE (leituras) FROM {{merged_days}}
