-- The first delivery holds all of the earliest arrivals, so the earliest arrival wins overall.
SELECT tag, leitura_em, vibracao_mm_s, temperatura_c, pressao_bar, corrente_a, recebido_em
FROM {{clean_readings}}
QUALIFY row_number() OVER (
    PARTITION BY tag, leitura_em ORDER BY recebido_em, vibracao_mm_s, temperatura_c, pressao_bar, corrente_a
) = 1
