SELECT 'work_orders' AS tabela, id FROM work_orders WHERE titulo[:7] != '[carga]'
UNION ALL
SELECT 'status_history', id FROM status_history WHERE comentario IS DISTINCT FROM 'gerador de carga'
