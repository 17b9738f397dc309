WITH existing (parent, valor) AS (
    SELECT 'person', id::VARCHAR FROM people
    UNION ALL SELECT 'machine', tag FROM equipment
    UNION ALL SELECT 'OS', id FROM work_orders
    UNION ALL SELECT 'PT', id FROM work_permits
),
mentioned (tabela, coluna, id, valor, parent) AS (
    SELECT 'work_orders', 'equipamento_tag', id, equipamento_tag, 'machine' FROM work_orders
    UNION ALL SELECT 'work_orders', 'solicitante_id', id, solicitante_id, 'person' FROM work_orders
    UNION ALL SELECT 'work_orders', 'responsavel_id', id, responsavel_id, 'person' FROM work_orders
    UNION ALL SELECT 'work_permits', 'solicitante_id', id, solicitante_id, 'person' FROM work_permits
    UNION ALL SELECT 'work_permits', 'aprovador_id', id, aprovador_id, 'person' FROM work_permits
    UNION ALL SELECT 'work_permits', 'ordem_id', id, ordem_id, 'OS' FROM work_permits
    UNION ALL SELECT 'lockouts', 'aplicado_por', id, aplicado_por, 'person' FROM lockouts
    UNION ALL SELECT 'lockouts', 'removido_por', id, removido_por, 'person' FROM lockouts
    UNION ALL SELECT 'lockouts', 'permissao_id', id, permissao_id, 'PT' FROM lockouts
    UNION ALL SELECT 'status_history', 'usuario_id', id, usuario_id, 'person' FROM status_history
    UNION ALL SELECT 'status_history', 'entidade_id', id, entidade_id, entidade FROM status_history
              WHERE entidade IN ('OS', 'PT')
)
SELECT tabela, coluna, id, valor FROM mentioned ANTI JOIN existing USING (parent, valor) WHERE valor IS NOT NULL
