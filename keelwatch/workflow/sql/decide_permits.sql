WITH judged AS (
    SELECT *, coalesce(early_refusal, CASE
               WHEN p.status != 'SOLICITADA' THEN 'wrong_status'
               WHEN papel NOT IN ('SUPERVISOR', 'SEGURANCA') THEN 'not_approver'
               WHEN acao = 'rejeitar' AND nullif(comentario, '') IS NULL THEN 'no_reason'
               WHEN usuario_id = p.solicitante_id THEN 'own_permit'
               WHEN acao = 'aprovar'
                    AND o.id IN (SELECT ordem_id FROM work_permits WHERE status IN ('APROVADA', 'EM_EXECUCAO'))
                   THEN 'already_active' END) AS refusal
    FROM {{permit_requests}}
    WHERE acao IN ('aprovar', 'rejeitar')
),
settled AS {{settled_requests}}
SELECT request_id, resultado, if(acao = 'aprovar', 'APROVADA', 'REJEITADA') AS status, usuario_id AS aprovador_id,
       recebido_em AS decidida_em, if(acao = 'aprovar', recebido_em, NULL) AS validade_inicio,
       validade_inicio + to_hours(p.validade_horas) AS validade_fim, p.version + 1 AS version
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
