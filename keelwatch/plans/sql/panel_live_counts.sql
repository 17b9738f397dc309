SELECT os_abertas, os_em_execucao, os_p1_abertas, pts_aguardando_aprovacao, pts_ativas, os_concluidas_7d
FROM (
    SELECT count(*) FILTER (ended IS NULL) AS os_abertas,
           count(*) FILTER (status = 'EM_EXECUCAO') AS os_em_execucao,
           count(*) FILTER (ended IS NULL AND prioridade = 'P1') AS os_p1_abertas,
           count(*) FILTER (status = 'CONCLUIDA' AND data_conclusao > TIMESTAMPTZ '2025-06-23 18:00:00Z')
               AS os_concluidas_7d
    FROM {{order_lifetimes}}
) POSITIONAL JOIN (
    SELECT count(*) FILTER (status = 'SOLICITADA') AS pts_aguardando_aprovacao,
           count(*) FILTER (status IN ('APROVADA', 'EM_EXECUCAO')) AS pts_ativas
    FROM work_permits
)
