-- The KPIs as of the latest arrival, by moving the conclusions as far as that lies from the usual instant.
WITH all_orders AS (FROM work_orders), latest AS {{latest_arrival}}
SELECT * REPLACE ((FROM latest)::DATE AS data_referencia, (FROM latest) AS atualizado_em)
FROM (
    WITH work_orders AS (
        SELECT * REPLACE (data_conclusao + (TIMESTAMPTZ '2025-06-30 18:00:00Z' - (FROM latest)) AS data_conclusao)
        FROM all_orders
    )
    FROM {{gold_unit_kpis}}
)
