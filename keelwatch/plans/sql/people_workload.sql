SELECT p.id,
       row_number() OVER (
           ORDER BY list_position(['TECNICO', 'SUPERVISOR', 'SEGURANCA', 'PLANEJADOR'], papel) NULLS LAST, nome, p.id
       )::INT AS posicao,
       nome, papel, p.unidade,
       (SELECT count(*) FROM {{open_orders}} WHERE solicitante_id = p.id) AS os_solicitadas,
       (SELECT count(*) FROM {{open_orders}} WHERE responsavel_id = p.id) AS os_atribuidas,
       (SELECT count(*) FROM work_permits WHERE aprovador_id = p.id AND status IN ('APROVADA', 'EM_EXECUCAO'))
           AS pts_aprovadas_ativas
FROM people p
WHERE ativo
