-- All readings, with NaN and infinities as nulls.
SELECT tag, unidade, tipo, leitura_em, recebido_em,
       if(isfinite(vibracao_mm_s), vibracao_mm_s, NULL) AS vibracao_mm_s,
       if(isfinite(temperatura_c), temperatura_c, NULL) AS temperatura_c,
       if(isfinite(pressao_bar), pressao_bar, NULL) AS pressao_bar,
       if(isfinite(corrente_a), corrente_a, NULL) AS corrente_a
FROM telemetry
