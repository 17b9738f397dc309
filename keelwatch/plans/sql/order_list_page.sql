WITH matches AS (
    FROM work_orders
    WHERE status = 'CONCLUIDA' AND contains(lower(concat_ws('|', numero, titulo, equipamento_tag)), 'bomba')
)
SELECT posicao, id, numero, titulo, data_abertura, solicitante_nome, responsavel_nome, pt_ativa.numero AS pt_numero,
       total, paginas
FROM (WITH work_orders AS (FROM matches) FROM {{listed_orders}}) WHERE posicao BETWEEN 26 AND 50
