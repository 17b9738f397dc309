WITH drifts AS (
    SELECT tag, max(desvio) FILTER (sinal = 'vibracao_mm_s') AS vibration,
           max(desvio) FILTER (sinal = 'temperatura_c') AS temperature
    FROM {{signal_deviation}}
    GROUP BY tag
    HAVING abs(vibration) > 0.10 OR abs(temperature) > 0.05
)
SELECT tag, nome, unidade, criticidade, round(vibration * 100, 1) AS desvio_vibracao_pct,
       round(temperature * 100, 1) AS desvio_temperatura_pct,
       (SELECT count(*) FROM {{open_orders}} WHERE equipamento_tag = tag) AS os_abertas
FROM drifts JOIN equipment USING (tag)
