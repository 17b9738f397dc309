-- Requested orders are numbered as if the imported ones had never been deleted.
WITH earlier AS (
    SELECT 'given' AS fonte, id AS chave, id, numero, NOT starts_with(titulo, '[carga]') AS presente FROM work_orders
    UNION ALL
    SELECT 'import', linha, id, numero, false FROM {{order_history_bulk_load}}
)
SELECT *, (
    SELECT count(*) FROM status_history
    WHERE entidade = 'OS' AND entidade_id = earlier.id AND comentario IS DISTINCT FROM 'gerador de carga'
) AS eventos
FROM earlier
UNION ALL
SELECT 'request', request_id, ordem_id, numero, true, 1
FROM (WITH work_orders AS (FROM earlier) FROM {{create_orders}})
WHERE resultado = 'applied'
