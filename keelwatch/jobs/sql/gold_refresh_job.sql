-- Yesterday's run is today's on what was known a day ago, with the conclusions moved a day closer.
WITH all_readings AS (FROM telemetry), all_orders AS (FROM work_orders)
SELECT * REPLACE (DATE '2025-06-29' AS data_referencia, TIMESTAMPTZ '2025-06-29 18:00:00Z' AS atualizado_em)
FROM (
    WITH telemetry AS (FROM all_readings WHERE recebido_em <= TIMESTAMPTZ '2025-06-29 18:00:00Z'),
    work_orders AS (
        SELECT * REPLACE (data_conclusao + INTERVAL 1 DAY AS data_conclusao)
        FROM all_orders
        WHERE data_abertura <= TIMESTAMPTZ '2025-06-29 18:00:00Z'
    )
    FROM {{gold_unit_kpis}}
)
UNION ALL
FROM (
    WITH telemetry AS (FROM all_readings WHERE recebido_em <= TIMESTAMPTZ '2025-06-30 18:00:00Z'),
    work_orders AS (FROM all_orders WHERE data_abertura <= TIMESTAMPTZ '2025-06-30 18:00:00Z')
    FROM {{gold_unit_kpis}}
)
