-- All finite values of each signal per machine type, of which the operating bands are estimates.
SELECT tipo, name AS sinal, list(value) AS samples
FROM (UNPIVOT {{finite_telemetry}} ON vibracao_mm_s, temperatura_c, pressao_bar, corrente_a)
GROUP BY ALL
