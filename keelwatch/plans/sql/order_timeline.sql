WITH placed AS (
    SELECT *, CASE entidade WHEN 'OS' THEN entidade_id
                            WHEN 'PT' THEN (SELECT p.ordem_id FROM work_permits p WHERE p.id = entidade_id)
              END AS ordem_id
    FROM status_history
)
SELECT id AS evento_id, ordem_id, row_number() OVER (PARTITION BY ordem_id ORDER BY criado_em, id)::INT AS posicao,
       entidade, entidade_id, de_status, para_status,
       (SELECT nome FROM people WHERE people.id = usuario_id) AS usuario_nome, criado_em
FROM placed
WHERE ordem_id IN (SELECT id FROM work_orders)
