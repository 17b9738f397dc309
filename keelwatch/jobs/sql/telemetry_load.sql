SELECT CASE WHEN t.tag IS NULL OR leitura_em IS NULL THEN 'null_key' WHEN e.tag IS NULL THEN 'unknown_tag'
            ELSE 'stored' END AS destino,
       if(destino = 'stored', e.unidade, NULL) AS unidade, leitura_em::DATE AS data, count(*) AS leituras,
       count(vibracao_mm_s) + count(temperatura_c) + count(pressao_bar) + count(corrente_a) AS valores
FROM {{finite_telemetry}} t LEFT JOIN equipment e ON e.tag = t.tag
GROUP BY ALL
