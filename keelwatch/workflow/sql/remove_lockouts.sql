WITH judged AS (
    SELECT r.* REPLACE (l.cadeado_numero AS cadeado_numero), bloqueio_id AS contested, 'already_removed' AS outrun,
           CASE WHEN papel IS NULL THEN 'bad_user'
                WHEN l.id IS NULL THEN 'not_found'
                WHEN removido_em IS NOT NULL THEN 'already_removed' END AS refusal
    FROM {{queued_requests}} r LEFT JOIN lockouts l ON l.id = bloqueio_id AND l.permissao_id = r.permissao_id
    WHERE acao = 'remover_bloqueio'
),
settled AS {{settled_requests}},
still_on AS (
    FROM lockouts WHERE removido_em IS NULL AND id NOT IN (SELECT bloqueio_id FROM settled WHERE resultado = 'applied')
)
SELECT request_id, resultado, bloqueio_id, cadeado_numero, usuario_id AS removido_por, recebido_em AS removido_em,
       (SELECT count(*) FROM still_on WHERE still_on.permissao_id = settled.permissao_id) AS restantes
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
