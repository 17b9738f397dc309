-- Hours are taken in hundredths and scores in tenths, so that a quotient on a half is exactly that.
WITH facts AS (
    SELECT unidade, 1 AS machine FROM equipment
    UNION ALL BY NAME
    SELECT unidade, 1 AS waiting FROM {{open_orders}}
    UNION ALL BY NAME
    SELECT unidade, (horas_indisponivel * 100)::BIGINT AS lost, if(tipo = 'CORRETIVA', lost, NULL) AS repair
    FROM work_orders
    WHERE status = 'CONCLUIDA' AND data_conclusao >= TIMESTAMPTZ '2025-05-31 18:00:00Z'
    UNION ALL BY NAME
    SELECT unidade, (health_score * 10)::BIGINT AS score FROM {{scored_machines}}
)
SELECT unidade, DATE '2025-06-30' AS data_referencia,
       round((count(machine) * 72000 - coalesce(sum(lost), 0)) * 100 / (count(machine) * 720)) / 100
           AS disponibilidade_pct,
       round(sum(repair) / (10 * count(repair))) / 10 AS mttr_horas,
       count(waiting) AS backlog_os,
       count(*) FILTER (score < 600) AS equipamentos_risco_alto,
       round(sum(score) / count(score)) / 10 AS health_score_medio,
       TIMESTAMPTZ '2025-06-30 18:00:00Z' AS atualizado_em
FROM facts
WHERE unidade IS NOT NULL
GROUP BY unidade
HAVING count(machine) > 0
