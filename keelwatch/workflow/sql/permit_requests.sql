-- Requests with their permit `p` and its order `o`, and the refusals that all steps of a permit share.
SELECT r.*, p, o, o.id AS contested, 'conflict' AS outrun,
       p.id IN (SELECT permissao_id FROM lockouts WHERE removido_em IS NULL) AS padlocked,
       CASE WHEN r.version IS NULL THEN 'invalid'
            WHEN papel IS NULL THEN 'bad_user'
            WHEN o.id IS NULL THEN 'not_found'
            WHEN r.version != p.version THEN 'stale' END AS early_refusal
FROM {{queued_requests}} r
LEFT JOIN work_permits p ON p.id = r.permissao_id
LEFT JOIN work_orders o ON o.id = p.ordem_id
