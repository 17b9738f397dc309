WITH judged AS (
    SELECT request_id, recebido_em, unidade,
           CASE WHEN equipamento_tag IS NULL OR coalesce(r.tipo, '') NOT IN ('CORRETIVA', 'PREVENTIVA', 'PREDITIVA')
                     OR coalesce(prioridade, '') NOT IN ('P1', 'P2', 'P3', 'P4')
                     OR length(coalesce(titulo, '')) NOT BETWEEN 3 AND 200 THEN 'invalid'
                WHEN unidade IS NULL THEN 'unknown_equipment'
                WHEN papel IS NULL THEN 'bad_user'
                ELSE 'applied' END AS resultado
    FROM {{queued_requests}} r LEFT JOIN equipment ON tag = equipamento_tag
    WHERE acao = 'criar_os'
),
created AS (
    SELECT *, (SELECT orders FROM {{highest_ids}}) + row_number() OVER (ORDER BY request_id) AS ordem_id
    FROM judged
    WHERE resultado = 'applied'
)
SELECT request_id, resultado, ordem_id, format('OS-{}-{:06d}', year(recebido_em), ordem_id) AS numero, unidade,
       'ABERTA' AS status, 'MANUAL' AS origem, 1 AS version, recebido_em AS data_abertura
FROM created
UNION ALL BY NAME
SELECT request_id, resultado FROM judged WHERE resultado != 'applied'
