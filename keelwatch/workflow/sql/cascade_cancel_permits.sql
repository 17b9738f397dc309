SELECT p.id AS permissao_id, p.ordem_id, p.status AS de_status, 'CANCELADA' AS status, p.version + 1 AS version,
       usuario_id, 'OS cancelada' AS comentario, recebido_em AS atualizado_em
FROM {{queued_requests}} r
JOIN work_orders o ON o.id = r.ordem_id AND o.version = r.version
JOIN work_permits p ON p.ordem_id = o.id
WHERE acao = 'mudar_os' AND para_status = 'CANCELADA' AND papel IS NOT NULL
  AND o.status IN ('ABERTA', 'PLANEJADA', 'AGUARDANDO_PT') AND p.status IN ('SOLICITADA', 'APROVADA')
QUALIFY request_id = min(request_id) OVER (PARTITION BY o.id)
