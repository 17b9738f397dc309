SELECT o.id, numero, status, titulo,
       (SELECT nome FROM people WHERE id = solicitante_id) AS solicitante_nome,
       (SELECT nome FROM people WHERE id = responsavel_id) AS responsavel_nome,
       (SELECT nome FROM equipment WHERE tag = equipamento_tag) AS equipamento_nome,
       pt_ativa
FROM work_orders o LEFT JOIN {{permits_in_progress}} ON ordem_id = o.id
WHERE solicitante_id IN (SELECT id FROM people)
