WITH permits AS (FROM work_permits WHERE ordem_id IN (SELECT id FROM work_orders)),
records AS (
    SELECT 'ordem' AS registro, *, id AS ordem_id, solicitante_id AS person, data_abertura AS momento FROM work_orders
    UNION ALL BY NAME
    SELECT 'permissao' AS registro, *, id AS permissao_id, solicitante_id AS person, criada_em AS momento FROM permits
    UNION ALL BY NAME
    SELECT 'bloqueio' AS registro, l.*, ordem_id, aplicado_por AS person, aplicado_em AS momento
    FROM lockouts l JOIN permits p ON p.id = permissao_id
    WHERE aplicado_por IN (SELECT id FROM people)
    UNION ALL BY NAME
    SELECT 'evento' AS registro, h.*, ordem_id, if(h.entidade = 'PT', h.entidade_id, NULL) AS permissao_id,
           usuario_id AS person, h.criado_em AS momento
    FROM status_history h JOIN {{order_timeline}} ON evento_id = h.id
)
SELECT registro, id, ordem_id, permissao_id, (SELECT nome FROM people WHERE id = person) AS pessoa_nome, momento,
       numero, status, version, equipamento_tag, unidade, prioridade, titulo,
       (SELECT nome FROM people WHERE id = aprovador_id) AS aprovador_nome, medidas_controle, comentario_decisao,
       cadeado_numero, ponto_isolamento, tipo_energia, removido_em, de_status, para_status, comentario
FROM records
