WITH permits AS (SELECT p.*, data_inicio, data_conclusao FROM work_permits p JOIN work_orders o ON o.id = ordem_id),
milestones (permissao_id, para_status, de_status, usuario_id, criado_em) AS (
    SELECT id, 'SOLICITADA', NULL, solicitante_id, criada_em FROM permits
    UNION ALL
    SELECT id, if(status = 'REJEITADA', status, 'APROVADA'), 'SOLICITADA', aprovador_id, decidida_em FROM permits
    UNION ALL
    SELECT id, 'EM_EXECUCAO', 'APROVADA', solicitante_id, data_inicio FROM permits
    WHERE status IN ('EM_EXECUCAO', 'ENCERRADA')
    UNION ALL
    SELECT id, status, 'EM_EXECUCAO', solicitante_id, data_conclusao FROM permits WHERE status = 'ENCERRADA'
)
SELECT *, NOT EXISTS (
           FROM status_history h WHERE entidade = 'PT' AND entidade_id = permissao_id AND h.para_status = m.para_status
       ) AS faltava
FROM milestones m
WHERE criado_em IS NOT NULL
