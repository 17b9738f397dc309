SELECT every.unidade, count(pending.id) AS backlog,
       count(*) FILTER (pending.prioridade = 'P1') AS p1_abertas,
       count(*) FILTER (pending.prioridade IN ('P1', 'P2')) AS criticas,
       count(*) FILTER (pending.status = 'EM_EXECUCAO') AS em_execucao,
       count(*) FILTER (every.origem = 'PREDITIVA_LAKEHOUSE') AS geradas_pelo_lakehouse
FROM work_orders every LEFT JOIN {{open_orders}} pending USING (id)
GROUP BY ALL
