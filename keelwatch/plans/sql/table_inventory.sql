SELECT 'telemetry' AS tabela, 'LAKE' AS camada, count(*) AS linhas, max(recebido_em) AS atualizado_em FROM telemetry
UNION ALL SELECT 'equipment', 'LAKE', count(*), NULL FROM equipment
UNION ALL SELECT 'people', 'OLTP', count(*), max(criado_em) FROM people
UNION ALL SELECT 'work_orders', 'OLTP', count(*), max(atualizado_em) FROM work_orders
UNION ALL SELECT 'work_permits', 'OLTP', count(*), max(atualizado_em) FROM work_permits
UNION ALL SELECT 'lockouts', 'OLTP', count(*), max(greatest(aplicado_em, removido_em)) FROM lockouts
UNION ALL SELECT 'status_history', 'OLTP', count(*), max(criado_em) FROM status_history
