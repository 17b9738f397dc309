-- Hours are taken in hundredths, so that a quotient on a half is exactly that.
WITH calendar AS (
    SELECT unidade, count(*) AS machines,
           TIMESTAMPTZ '2025-04-02 18:00:00Z' + to_days(unnest(range(90))::INT) AS cutoff
    FROM equipment
    WHERE unidade IS NOT NULL
    GROUP BY unidade
),
pairs AS (
    SELECT *, if(status = 'CONCLUIDA' AND data_conclusao BETWEEN cutoff - INTERVAL 30 DAY AND cutoff,
                 (horas_indisponivel * 100)::BIGINT, NULL) AS lost
    FROM calendar LEFT JOIN {{order_lifetimes}} USING (unidade)
)
SELECT unidade, cutoff::DATE AS data_referencia,
       round((machines * 72000 - coalesce(sum(lost), 0)) * 100 / (machines * 720)) / 100 AS disponibilidade_pct,
       round(sum(lost) FILTER (tipo = 'CORRETIVA') / (10 * count(lost) FILTER (tipo = 'CORRETIVA'))) / 10 AS mttr_horas,
       count(*) FILTER (data_abertura <= cutoff AND (ended <= cutoff) IS NOT TRUE) AS backlog_os
FROM pairs
GROUP BY unidade, cutoff, machines
