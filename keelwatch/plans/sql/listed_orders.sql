-- All orders as the list shows them, at 25 to a page.
SELECT row_number() OVER (ORDER BY data_abertura DESC, o.id DESC) AS posicao, o.*,
       (SELECT nome FROM people WHERE id = solicitante_id) AS solicitante_nome,
       (SELECT nome FROM people WHERE id = responsavel_id) AS responsavel_nome,
       pt_ativa, count(*) OVER () AS total, (total + 24) // 25 AS paginas
FROM work_orders o LEFT JOIN {{permits_in_progress}} ON ordem_id = o.id
