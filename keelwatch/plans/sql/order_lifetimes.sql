-- Orders with the time at which they left the backlog, null while open.
SELECT *, if(status IN ('CONCLUIDA', 'CANCELADA'), coalesce(data_conclusao, atualizado_em), NULL) AS ended
FROM work_orders
