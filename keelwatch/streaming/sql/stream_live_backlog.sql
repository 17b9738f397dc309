WITH latest AS (
    SELECT entidade_id AS id, last(para_status ORDER BY criado_em, status_history.id) AS status
    FROM status_history
    WHERE entidade = 'OS'
    GROUP BY entidade_id
)
SELECT unidade, latest.status, count(*) AS ordens, count(*) FILTER (prioridade IN ('P1', 'P2')) AS criticas
FROM latest JOIN work_orders USING (id)
WHERE latest.status NOT IN ('CONCLUIDA', 'CANCELADA')
GROUP BY ALL
