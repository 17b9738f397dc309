SELECT unidade, backlog_os, mttr_horas, disponibilidade_pct, health_score_medio,
       count(*) FILTER (risco = 'CRITICO') AS criticos, count(*) FILTER (risco = 'ALTO') AS altos
FROM {{gold_unit_kpis}} LEFT JOIN {{scored_machines}} USING (unidade)
GROUP BY ALL
