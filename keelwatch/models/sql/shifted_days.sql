-- The days that get an anomaly score, and whether some signal's mean was over 15 % off its early level.
WITH complete AS (
    UNPIVOT (FROM {{clean_readings}} WHERE vibracao_mm_s + temperatura_c + pressao_bar + corrente_a IS NOT NULL)
    ON vibracao_mm_s, temperatura_c, pressao_bar, corrente_a
),
trained AS (
    SELECT tag, name, avg(value) AS level FROM complete WHERE leitura_em < '2025-06-10'
    GROUP BY ALL HAVING count(*) >= 20
),
days AS (
    SELECT tag, leitura_em::DATE AS data, count(*) AS leituras, abs(avg(value) - level) > 0.15 * abs(level) AS off
    FROM complete JOIN trained USING (tag, name)
    WHERE data >= '2025-06-10'
    GROUP BY tag, data, name, level
)
SELECT tag, data, leituras, bool_or(off) AS shifted FROM days GROUP BY ALL ORDER BY ALL
