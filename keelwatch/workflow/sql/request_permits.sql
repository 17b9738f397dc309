WITH judged AS (
    SELECT r.*, o.version + (status = 'PLANEJADA')::INT AS ordem_version,
           ordem_id AS contested, 'in_progress' AS outrun,
           CASE WHEN r.tipo NOT IN ('GERAL', 'TRABALHO_A_QUENTE', 'ELETRICA', 'ESPACO_CONFINADO', 'ALTURA')
                     OR r.tipo IS NULL OR validade_horas NOT BETWEEN 1 AND 24 THEN 'invalid'
                WHEN papel IS NULL THEN 'bad_user'
                WHEN o.id IS NULL THEN 'not_found'
                WHEN status NOT IN ('PLANEJADA', 'AGUARDANDO_PT') THEN 'wrong_status'
                WHEN o.id IN (SELECT ordem_id FROM {{permits_in_progress}}) THEN 'in_progress' END AS refusal
    FROM {{queued_requests}} r LEFT JOIN work_orders o ON o.id = ordem_id
    WHERE acao = 'criar_pt'
),
settled AS {{settled_requests}}
SELECT request_id, resultado,
       (SELECT permits FROM {{highest_ids}}) + row_number() OVER (ORDER BY request_id) AS permissao_id,
       coalesce(validade_horas, 8) AS validade_horas, requer_loto IS TRUE AS requer_loto,
       coalesce(riscos, []) AS riscos, ordem_version
FROM settled
WHERE resultado = 'applied'
UNION ALL BY NAME
SELECT request_id, resultado FROM settled WHERE resultado != 'applied'
