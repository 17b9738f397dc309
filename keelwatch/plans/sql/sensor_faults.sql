SELECT tag, unidade, sinal,
       CASE WHEN ultima_leitura IS NULL THEN 'never_reported'
            WHEN ultima_leitura < TIMESTAMPTZ '2025-06-29 18:00:00Z' THEN 'silent'
            WHEN recente IS NULL THEN 'no_recent_values'
            WHEN base IS NULL THEN 'no_baseline'
            WHEN base = 0 THEN 'zero_baseline' END AS problema,
       ultima_leitura
FROM (SELECT *, unnest((SELECT list(sinal) FROM {{signal_rules}})) AS sinal FROM equipment)
LEFT JOIN {{signal_deviation}} USING (tag, sinal)
WHERE problema IS NOT NULL
