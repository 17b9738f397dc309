WITH judged AS (
    SELECT r.*, ordem_id AS contested, 'conflict' AS outrun,
           CASE WHEN r.version IS NULL OR para_status IS NULL THEN 'invalid'
                WHEN papel IS NULL THEN 'bad_user'
                WHEN o.id IS NULL THEN 'not_found'
                WHEN r.version != o.version THEN 'stale'
                WHEN status || ' > ' || para_status NOT IN (
                    'ABERTA > PLANEJADA', 'PLANEJADA > AGUARDANDO_PT',
                    'ABERTA > CANCELADA', 'PLANEJADA > CANCELADA', 'AGUARDANDO_PT > CANCELADA'
                ) THEN 'illegal' END AS refusal
    FROM {{queued_requests}} r LEFT JOIN work_orders o ON o.id = ordem_id
    WHERE acao = 'mudar_os'
),
settled AS {{settled_requests}}
SELECT r.request_id, r.resultado, o.status AS de_status, coalesce(w.para_status, o.status) AS status,
       coalesce(w.version + 1, o.version) AS version, coalesce(w.recebido_em, o.atualizado_em) AS atualizado_em
FROM settled r
LEFT JOIN work_orders o ON o.id = r.ordem_id
LEFT JOIN settled w ON w.ordem_id = o.id AND w.resultado = 'applied'
