WITH judged AS (
    SELECT *, o.status = 'AGUARDANDO_PT' AS moves, coalesce(early_refusal, CASE
               WHEN p.status != 'APROVADA' THEN 'wrong_status'
               WHEN recebido_em > p.validade_fim THEN 'expired'
               WHEN p.requer_loto AND NOT padlocked THEN 'no_lockout' END) AS refusal
    FROM {{permit_requests}}
    WHERE acao = 'iniciar'
),
settled AS {{settled_requests}}
SELECT request_id, resultado, p.version + 1 AS version, if(moves, 'EM_EXECUCAO', o.status) AS ordem_status,
       o.version + moves::INT AS ordem_version, if(moves, recebido_em, o.data_inicio) AS data_inicio
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
