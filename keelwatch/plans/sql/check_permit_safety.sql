WITH work AS (
    SELECT p.id AS permissao_id, numero, ordem_id, validade_inicio, validade_fim, requer_loto,
           para_status AS step, min(criado_em) AS momento
    FROM work_permits p JOIN status_history ON entidade = 'PT' AND entidade_id = p.id
    GROUP BY ALL
),
judged AS (
    SELECT *, EXISTS (
        FROM lockouts l
        WHERE l.permissao_id = work.permissao_id AND aplicado_em <= momento
          AND (removido_em IS NULL OR removido_em > momento)
    ) AS locked
    FROM work
)
SELECT permissao_id, numero, ordem_id, problema, momento
FROM (
    SELECT *, 'started_early' AS problema FROM judged WHERE step = 'EM_EXECUCAO' AND momento < validade_inicio
    UNION ALL
    SELECT *, 'started_expired' FROM judged WHERE step = 'EM_EXECUCAO' AND momento > validade_fim
    UNION ALL
    SELECT *, 'started_unlocked' FROM judged WHERE step = 'EM_EXECUCAO' AND requer_loto AND NOT locked
    UNION ALL
    SELECT *, 'closed_locked' FROM judged WHERE step = 'ENCERRADA' AND locked
)
