WITH judged AS (
    SELECT r.*, ordem_id AS contested, 'conflict' AS outrun,
           CASE WHEN r.version IS NULL OR length(r.titulo) NOT BETWEEN 3 AND 200
                     OR r.prioridade NOT IN ('P1', 'P2', 'P3', 'P4') THEN 'invalid'
                WHEN papel IS NULL THEN 'bad_user'
                WHEN o.id IS NULL THEN 'not_found'
                WHEN r.version != o.version THEN 'stale'
                WHEN status IN ('CONCLUIDA', 'CANCELADA') THEN 'final'
                WHEN r.responsavel_id NOT IN (SELECT id FROM people) THEN 'bad_assignee'
                WHEN coalesce(r.titulo, r.descricao, r.prioridade) IS NULL AND r.responsavel_id IS NULL
                     AND r.data_prevista IS NULL THEN 'empty' END AS refusal
    FROM {{queued_requests}} r LEFT JOIN work_orders o ON o.id = ordem_id
    WHERE acao = 'editar_os'
),
settled AS {{settled_requests}}
SELECT r.request_id, r.resultado, coalesce(w.titulo, o.titulo) AS titulo,
       coalesce(w.descricao, o.descricao) AS descricao, coalesce(w.prioridade, o.prioridade) AS prioridade,
       coalesce(w.responsavel_id, o.responsavel_id) AS responsavel_id,
       coalesce(w.data_prevista, o.data_prevista) AS data_prevista, coalesce(w.version + 1, o.version) AS version,
       coalesce(w.recebido_em, o.atualizado_em) AS atualizado_em
FROM settled r
LEFT JOIN work_orders o ON o.id = r.ordem_id
LEFT JOIN settled w ON w.ordem_id = o.id AND w.resultado = 'applied'
