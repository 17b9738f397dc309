WITH firsts AS (
    SELECT entidade_id, para_status = 'SOLICITADA' AS asks, floor(epoch(min(criado_em))) AS second
    FROM status_history
    WHERE entidade = 'PT' AND para_status IN ('SOLICITADA', 'APROVADA', 'REJEITADA')
    GROUP BY ALL
),
waits AS (
    SELECT entidade_id, decision.second - request.second AS seconds
    FROM (FROM firsts WHERE NOT asks) decision LEFT JOIN (FROM firsts WHERE asks) request USING (entidade_id)
)
SELECT unidade, p.tipo, count(*) AS pts_decididas,
       round(sum(seconds) / (36 * count(seconds))) / 100 AS horas_ate_decisao
FROM waits JOIN work_permits p ON p.id = entidade_id JOIN work_orders o ON o.id = ordem_id
GROUP BY ALL
