-- Per signal: its place in ties, its sensitivity, its name on screens and what to inspect.
SELECT * FROM (VALUES
    ('vibracao_mm_s', 1, 1.00, 'Vibração',
     'Programar análise de vibração e inspeção de mancais, balanceamento e alinhamento'),
    ('temperatura_c', 2, 0.25, 'Temperatura',
     'Verificar lubrificação e sistema de resfriamento; inspecionar por termografia'),
    ('pressao_bar', 3, 0.35, 'Pressão',
     'Inspecionar selos, válvulas e possíveis vazamentos; aferir a instrumentação'),
    ('corrente_a', 4, 0.40, 'Corrente',
     'Verificar carga do motor, isolamento elétrico e sobrecorrente')
) rules (sinal, place, sensitivity, label, advice)
