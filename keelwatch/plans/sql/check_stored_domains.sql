SELECT 'people' AS tabela, id, 'papel' AS coluna, 'enum' AS regra FROM people
WHERE papel NOT IN ('TECNICO', 'SUPERVISOR', 'SEGURANCA', 'PLANEJADOR')
UNION ALL
SELECT 'work_orders', id, 'tipo', 'enum' FROM work_orders WHERE tipo NOT IN ('CORRETIVA', 'PREVENTIVA', 'PREDITIVA')
UNION ALL
SELECT 'work_orders', id, 'prioridade', 'enum' FROM work_orders WHERE prioridade NOT IN ('P1', 'P2', 'P3', 'P4')
UNION ALL
SELECT 'work_orders', id, 'status', 'enum' FROM work_orders
WHERE status NOT IN ('ABERTA', 'PLANEJADA', 'AGUARDANDO_PT', 'EM_EXECUCAO', 'CONCLUIDA', 'CANCELADA')
UNION ALL
SELECT 'work_orders', id, 'origem', 'enum' FROM work_orders WHERE origem NOT IN ('MANUAL', 'PREDITIVA_LAKEHOUSE')
UNION ALL
SELECT 'work_orders', id, 'titulo', 'length' FROM work_orders WHERE length(titulo) NOT BETWEEN 3 AND 200
UNION ALL
SELECT 'work_orders', id, 'horas_indisponivel', 'range' FROM work_orders WHERE horas_indisponivel < 0
UNION ALL
SELECT 'work_permits', id, 'tipo', 'enum' FROM work_permits
WHERE tipo NOT IN ('GERAL', 'TRABALHO_A_QUENTE', 'ELETRICA', 'ESPACO_CONFINADO', 'ALTURA')
UNION ALL
SELECT 'work_permits', id, 'status', 'enum' FROM work_permits
WHERE status NOT IN ('SOLICITADA', 'APROVADA', 'EM_EXECUCAO', 'ENCERRADA', 'REJEITADA', 'CANCELADA')
UNION ALL
SELECT 'work_permits', id, 'validade_horas', 'range' FROM work_permits WHERE validade_horas NOT BETWEEN 1 AND 24
UNION ALL
SELECT 'work_permits', id, 'aprovador_id', 'separation' FROM work_permits WHERE aprovador_id = solicitante_id
UNION ALL
SELECT 'lockouts', id, 'tipo_energia', 'enum' FROM lockouts
WHERE tipo_energia NOT IN ('ELETRICA', 'HIDRAULICA', 'PNEUMATICA', 'MECANICA', 'QUIMICA')
UNION ALL
SELECT 'status_history', id, 'entidade', 'enum' FROM status_history WHERE entidade NOT IN ('OS', 'PT')
