WITH cutoffs AS (SELECT TIMESTAMPTZ '2025-06-17 18:00:00Z' + to_days(n::INT) AS cutoff FROM range(14) days (n)),
aged AS (
    SELECT *, max(leitura_em) OVER (PARTITION BY tag, cutoff) - leitura_em AS age
    FROM {{signal_values}} JOIN cutoffs ON leitura_em <= cutoff
    WHERE tag IN (SELECT tag FROM equipment)
),
severities AS (
    SELECT tag, cutoff,
           avg(valor) FILTER (age > INTERVAL 10 DAY) AS base,
           abs(avg(valor) FILTER (age <= INTERVAL 6 HOUR) / nullif(base, 0) - 1) / any_value(sensitivity) AS n
    FROM aged JOIN {{signal_rules}} USING (sinal)
    GROUP BY tag, cutoff, sinal
),
open_then AS (
    SELECT equipamento_tag AS tag, cutoff, count(*) AS orders
    FROM {{order_lifetimes}} JOIN cutoffs ON data_abertura <= cutoff AND (ended <= cutoff) IS NOT TRUE
    WHERE tipo = 'CORRETIVA'
    GROUP BY ALL
),
scores AS (
    SELECT tag, cutoff::DATE AS data,
           60 * max(n) + 15 * avg(n) + 5 * coalesce(orders, 0) AS penalty,
           if(count(n) < 4, 100, round(greatest(100 - penalty, 0)::DECIMAL(13, 10), 1)::DOUBLE) AS health_score,
           CASE WHEN health_score >= 80 THEN 'BAIXO' WHEN health_score >= 60 THEN 'MEDIO'
                WHEN health_score >= 40 THEN 'ALTO' ELSE 'CRITICO' END AS risco
    FROM severities LEFT JOIN open_then USING (tag, cutoff)
    GROUP BY tag, cutoff, orders
)
SELECT tag, data, health_score, risco, lag(risco) OVER (PARTITION BY tag ORDER BY data) AS risco_anterior FROM scores
