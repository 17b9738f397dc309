WITH judged AS (
    SELECT r.*, cadeado_numero AS contested, 'in_use' AS outrun,
           CASE WHEN length(coalesce(ponto_isolamento, '')) < 2 OR coalesce(cadeado_numero, '') = ''
                     OR coalesce(tipo_energia, '')
                         NOT IN ('ELETRICA', 'HIDRAULICA', 'PNEUMATICA', 'MECANICA', 'QUIMICA')
                    THEN 'invalid'
                WHEN papel IS NULL THEN 'bad_user'
                WHEN p.id IS NULL THEN 'not_found'
                WHEN status NOT IN ('APROVADA', 'EM_EXECUCAO') THEN 'wrong_status'
                WHEN cadeado_numero IN (SELECT cadeado_numero FROM lockouts WHERE removido_em IS NULL) THEN 'in_use'
           END AS refusal
    FROM {{queued_requests}} r LEFT JOIN work_permits p ON p.id = permissao_id
    WHERE acao = 'aplicar_bloqueio'
),
settled AS {{settled_requests}}
SELECT request_id, resultado,
       (SELECT padlocks FROM {{highest_ids}}) + row_number() OVER (ORDER BY request_id) AS bloqueio_id,
       permissao_id, cadeado_numero, usuario_id AS aplicado_por, recebido_em AS aplicado_em
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
