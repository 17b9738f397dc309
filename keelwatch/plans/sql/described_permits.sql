-- The permits whose order and requester exist, with what the screens show of them.
SELECT p.*, o.numero AS ordem_numero, o.titulo AS ordem_titulo, o.equipamento_tag, o.unidade,
       (SELECT nome FROM people WHERE id = p.solicitante_id) AS solicitante_nome,
       (SELECT nome FROM people WHERE id = p.aprovador_id) AS aprovador_nome
FROM work_permits p JOIN work_orders o ON o.id = p.ordem_id
WHERE p.solicitante_id IN (SELECT id FROM people)
