WITH lacking AS (
    SELECT o.id, o.status AS step, e.tipo AS machine, data_abertura, data_inicio, min(s.id) AS supervisor
    FROM work_orders o
    JOIN equipment e ON tag = equipamento_tag
    JOIN people s ON s.unidade = o.unidade AND s.ativo AND s.papel = 'SUPERVISOR' AND s.id != o.solicitante_id
    WHERE o.id NOT IN (SELECT ordem_id FROM work_permits)
    GROUP BY ALL
)
SELECT id AS ordem_id,
       coalesce(MAP {'BOMBA': 'GERAL', 'COMPRESSOR': 'TRABALHO_A_QUENTE', 'TURBOGERADOR': 'ELETRICA',
                     'SEPARADOR': 'ESPACO_CONFINADO'}[machine], 'ALTURA') AS tipo,
       MAP {'AGUARDANDO_PT': 'SOLICITADA', 'EM_EXECUCAO': 'EM_EXECUCAO', 'CONCLUIDA': 'ENCERRADA'}[step] AS status,
       if(status = 'EM_EXECUCAO', 12, 8) AS validade_horas,
       if(status = 'SOLICITADA', NULL, supervisor) AS aprovador_id,
       least(data_abertura + INTERVAL 60 MINUTE,
             coalesce(data_inicio - INTERVAL 30 MINUTE, TIMESTAMPTZ '2025-06-30 18:00:00Z')) AS criada_em,
       data_inicio - INTERVAL 30 MINUTE AS decidida_em,
       decidida_em + to_hours(validade_horas) AS validade_fim
FROM lacking
WHERE status IS NOT NULL
