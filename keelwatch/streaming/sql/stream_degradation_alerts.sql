WITH readings AS (SELECT *, leitura_em >= TIMESTAMPTZ '2025-06-20 18:00:00Z' AS watched FROM {{clean_readings}}),
baselines AS (
    SELECT tag, nullif(avg(vibracao_mm_s), 0) AS vibration, nullif(avg(temperatura_c), 0) AS temperature
    FROM readings
    WHERE NOT watched
    GROUP BY tag
)
SELECT tag, time_bucket(INTERVAL 6 HOUR, leitura_em) AS inicio, count(*) AS leituras,
       avg(vibracao_mm_s) / vibration - 1 AS desvio_vibracao, avg(temperatura_c) / temperature - 1 AS desvio_temperatura
FROM readings JOIN baselines USING (tag)
WHERE watched
GROUP BY tag, inicio, vibration, temperature
HAVING abs(desvio_vibracao) > 0.10 OR abs(desvio_temperatura) > 0.05
