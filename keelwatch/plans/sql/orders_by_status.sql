SELECT status,
       coalesce(
           list_position(['ABERTA', 'PLANEJADA', 'AGUARDANDO_PT', 'EM_EXECUCAO', 'CONCLUIDA', 'CANCELADA'], status), 99
       )::INT AS posicao,
       count(*) AS total,
       count(*) FILTER (ended IS NULL OR data_abertura > TIMESTAMPTZ '2025-05-31 18:00:00Z') AS no_painel
FROM {{order_lifetimes}}
GROUP BY status
