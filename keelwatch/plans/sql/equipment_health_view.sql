SELECT tag, row_number() OVER (ORDER BY health_score NULLS LAST, tag) AS posicao,
       e.nome, e.unidade, health_score, risco,
       CASE WHEN health_score >= 75 THEN 'BAIXO' WHEN health_score >= 55 THEN 'MEDIO'
            WHEN health_score >= 35 THEN 'ALTO' WHEN health_score >= 0 THEN 'CRITICO' END AS risco_tela,
       prob_falha_30d, (SELECT count(*) FROM {{open_orders}} WHERE equipamento_tag = tag) AS os_abertas,
       max(atualizado_em) OVER () AS atualizado_em
FROM equipment e LEFT JOIN {{scored_machines}} USING (tag)
