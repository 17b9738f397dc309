SELECT regra, chave, count(*) AS linhas, min(id) AS menor_id, max(id) AS maior_id
FROM (
    SELECT 'order_numero' AS regra, numero AS chave, id FROM work_orders
    UNION ALL
    SELECT 'permit_numero', numero, id FROM work_permits
    UNION ALL
    SELECT 'person_email', email, id FROM people
    UNION ALL
    SELECT 'active_permit', ordem_id::VARCHAR, id FROM work_permits WHERE status IN ('APROVADA', 'EM_EXECUCAO')
    UNION ALL
    SELECT 'padlock_in_use', cadeado_numero, id FROM lockouts WHERE removido_em IS NULL
)
GROUP BY ALL
HAVING linhas > 1
