-- One row per reading and signal, null values included.
SELECT tag, leitura_em, sinal, valor
FROM {{clean_readings}}
UNPIVOT INCLUDE NULLS (valor FOR sinal IN (vibracao_mm_s, temperatura_c, pressao_bar, corrente_a))
