-- Status events with the status that the one before left, and whether the workflow allows their move.
SELECT *, lag(para_status) OVER (PARTITION BY entidade, entidade_id ORDER BY criado_em, id) AS status_anterior,
       concat(entidade, ' ', de_status || ' ', '> ', para_status) IN (
           'OS > ABERTA', 'OS ABERTA > PLANEJADA', 'OS PLANEJADA > AGUARDANDO_PT', 'OS AGUARDANDO_PT > EM_EXECUCAO',
           'OS EM_EXECUCAO > CONCLUIDA', 'OS ABERTA > CANCELADA', 'OS PLANEJADA > CANCELADA',
           'OS AGUARDANDO_PT > CANCELADA',
           'PT > SOLICITADA', 'PT SOLICITADA > APROVADA', 'PT APROVADA > EM_EXECUCAO', 'PT EM_EXECUCAO > ENCERRADA',
           'PT SOLICITADA > REJEITADA', 'PT SOLICITADA > CANCELADA', 'PT APROVADA > CANCELADA'
       ) AS legal
FROM status_history
WHERE para_status NOT IN ('LOTO_APLICADO', 'LOTO_REMOVIDO')
