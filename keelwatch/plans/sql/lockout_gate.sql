SELECT p.id, status, count(l.id) AS bloqueios_ativos, requer_loto IS TRUE AND bloqueios_ativos = 0 AS falta_loto,
       bloqueios_ativos > 0 AND status IN ('ENCERRADA', 'REJEITADA', 'CANCELADA') AS cadeado_esquecido
FROM work_permits p LEFT JOIN lockouts l ON permissao_id = p.id AND removido_em IS NULL
GROUP BY p.id, status, requer_loto
HAVING status IN ('APROVADA', 'EM_EXECUCAO') OR bloqueios_ativos > 0
