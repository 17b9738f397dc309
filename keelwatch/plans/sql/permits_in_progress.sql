-- Each order's newest permit in progress.
SELECT ordem_id, arg_max(struct_pack(id, numero, status, tipo), id) AS pt_ativa
FROM work_permits
WHERE status IN ('SOLICITADA', 'APROVADA', 'EM_EXECUCAO')
GROUP BY ALL
