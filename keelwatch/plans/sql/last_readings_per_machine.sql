SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY leitura_em DESC, vibracao_mm_s DESC)::INT AS posicao,
       leitura_em, vibracao_mm_s
FROM {{clean_readings}}
WHERE vibracao_mm_s IS NOT NULL
QUALIFY posicao <= 30
