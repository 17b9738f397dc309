WITH findings AS (
    SELECT tag, e.unidade, coalesce(risco, 'MEDIO') AS risk, coalesce(health_score::VARCHAR, '—') AS score,
           coalesce(principal_sinal, 'desvio de comportamento') AS finding,
           coalesce(recomendacao, 'inspecionar o equipamento') AS advice,
           MAP {'CRITICO': 'P1', 'ALTO': 'P2', 'MEDIO': 'P3'}[risk] AS prioridade,
           (SELECT min(id) FROM people WHERE ativo AND papel = 'PLANEJADOR') AS solicitante_id
    FROM equipment e LEFT JOIN {{scored_machines}} USING (tag)
    WHERE tag NOT IN (SELECT equipamento_tag FROM {{open_orders}} WHERE origem = 'PREDITIVA_LAKEHOUSE')
)
SELECT tag AS equipamento_tag,
       (SELECT greatest(1_000_000_000_000_000, max(id)) FROM work_orders)
           + row_number() OVER (ORDER BY prioridade, tag) AS id,
       unidade, 'PREDITIVA' AS tipo, prioridade, 'ABERTA' AS status, 'PREDITIVA_LAKEHOUSE' AS origem,
       'Manutenção preditiva — ' || finding AS titulo,
       format('OS gerada a partir do health score calculado no Lakehouse (score {}, risco {}). Recomendação: {}.',
              score, risk, advice) AS descricao,
       solicitante_id
FROM findings
WHERE unidade IS NOT NULL AND risk != 'BAIXO' AND solicitante_id IS NOT NULL
