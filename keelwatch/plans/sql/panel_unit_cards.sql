WITH latest AS (
    SELECT * REPLACE (disponibilidade_pct * if(disponibilidade_pct <= 1, 100, 1) AS disponibilidade_pct)
    FROM {{unit_kpi_history}}
    QUALIFY data_referencia = max(data_referencia) OVER (PARTITION BY unidade)
)
SELECT unidade, data_referencia, disponibilidade_pct,
       CASE WHEN disponibilidade_pct >= 95 THEN 'good' WHEN disponibilidade_pct >= 90 THEN 'warning'
            WHEN disponibilidade_pct IS NULL THEN 'unknown' ELSE 'bad' END AS faixa,
       mttr_horas, backlog_os
FROM latest
