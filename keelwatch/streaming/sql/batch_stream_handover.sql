WITH master AS {{stream_sync_continuous}},
readings AS (SELECT *, NULL::VARCHAR AS unidade, NULL::VARCHAR AS tipo FROM {{telemetry_append_new}}),
health AS (WITH telemetry AS (FROM readings), equipment AS (FROM master) FROM {{scored_machines}}),
days AS (
    WITH telemetry AS (FROM readings)
    SELECT tag, count(*) AS dias, sum(leituras)::BIGINT AS leituras, last(vibracao_mm_s ORDER BY data) AS vibracao_mm_s
    FROM {{daily_means}}
    GROUP BY tag
)
SELECT tag, master.nome, master.unidade, health_score, risco, ultima_leitura,
       coalesce(dias, 0) AS dias, coalesce(leituras, 0) AS leituras, vibracao_mm_s
FROM master LEFT JOIN health USING (tag) LEFT JOIN days USING (tag)
