SELECT ordem_id, id IS NOT NULL AS encontrada, numero, equipamento_tag, status, titulo, descricao, version
FROM (SELECT DISTINCT ordem_id FROM app_requests WHERE ordem_id IS NOT NULL) LEFT JOIN work_orders ON id = ordem_id
