WITH lacking AS (
    SELECT *, ['ABERTA', 'PLANEJADA', 'AGUARDANDO_PT', 'EM_EXECUCAO', 'CONCLUIDA'] AS whole,
           coalesce(whole[:list_position(whole, status)], ['ABERTA', 'CANCELADA']) AS path,
           coalesce(data_conclusao, data_inicio, data_abertura + INTERVAL 6 HOUR) AS finish,
           epoch_us(least(finish, TIMESTAMPTZ '2025-06-30 18:00:00Z')) - epoch_us(data_abertura) AS span
    FROM work_orders
    WHERE id NOT IN (SELECT entidade_id FROM status_history WHERE entidade = 'OS')
)
SELECT id AS ordem_id, passo::INT AS passo, path[passo - 1] AS de_status, path[passo] AS para_status,
       solicitante_id AS usuario_id,
       data_abertura + to_microseconds(if(passo = 1, 0, floor(span * (passo - 1) / (len(path) - 1)))::BIGINT)
           AS criado_em
FROM (SELECT *, generate_subscripts(path, 1) AS passo FROM lacking)
