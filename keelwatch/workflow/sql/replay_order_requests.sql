WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY ordem_id ORDER BY request_id) AS turn,
           acao = 'editar_os'
               AND (coalesce(titulo, descricao, prioridade) IS NOT NULL OR responsavel_id IS NOT NULL
                    OR data_prevista IS NOT NULL)
               AND (length(titulo) BETWEEN 3 AND 200 AND prioridade IN ('P1', 'P2', 'P3', 'P4')
                    AND responsavel_id IN (SELECT id FROM people)) IS NOT FALSE AS sound_edit
    FROM {{queued_requests}}
    WHERE acao IN ('editar_os', 'mudar_os')
),
states AS (
    SELECT id, status, titulo, prioridade, responsavel_id, data_prevista, version, atualizado_em,
           0::BIGINT AS aplicadas, 0::BIGINT AS recusadas
    FROM work_orders
    WHERE id IN (SELECT ordem_id FROM queue)
    UNION ALL
    SELECT o.id, if(moves, r.para_status, o.status), coalesce(if(edits, r.titulo, NULL), o.titulo),
           coalesce(if(edits, r.prioridade, NULL), o.prioridade),
           coalesce(if(edits, r.responsavel_id, NULL), o.responsavel_id),
           coalesce(if(edits, r.data_prevista, NULL), o.data_prevista), o.version + step,
           if(step = 1, r.recebido_em, o.atualizado_em), o.aplicadas + step, o.recusadas + 1 - step
    FROM (
        SELECT o, r, r.papel IS NOT NULL AND r.version = o.version AS allowed,
               allowed AND sound_edit AND o.status NOT IN ('CONCLUIDA', 'CANCELADA') AS edits,
               allowed AND acao = 'mudar_os' AND o.status || ' > ' || para_status IN (
                   'ABERTA > PLANEJADA', 'PLANEJADA > AGUARDANDO_PT',
                   'ABERTA > CANCELADA', 'PLANEJADA > CANCELADA', 'AGUARDANDO_PT > CANCELADA'
               ) AS moves,
               if(edits OR moves, 1, 0) AS step
        FROM states o JOIN queue r ON r.ordem_id = o.id AND turn = aplicadas + recusadas + 1
    )
)
FROM states QUALIFY aplicadas + recusadas = max(aplicadas + recusadas) OVER (PARTITION BY id)
