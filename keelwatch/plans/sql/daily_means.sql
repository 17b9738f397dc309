-- Each signal's rounded mean per machine and UTC day.
SELECT tag, leitura_em::DATE AS data, count(*) AS leituras,
       round(favg(vibracao_mm_s), 3) AS vibracao_mm_s,
       round(favg(temperatura_c), 2) AS temperatura_c,
       round(favg(pressao_bar), 2) AS pressao_bar,
       round(favg(corrente_a), 1) AS corrente_a
FROM {{clean_readings}}
GROUP BY ALL
