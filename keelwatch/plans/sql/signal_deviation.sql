WITH aged AS (
    SELECT *, max(leitura_em) OVER (PARTITION BY tag) AS ultima_leitura, ultima_leitura - leitura_em AS age
    FROM {{signal_values}}
)
SELECT tag, sinal, ultima_leitura,
       avg(valor) FILTER (age > INTERVAL 10 DAY) AS base,
       avg(valor) FILTER (age <= INTERVAL 6 HOUR) AS recente,
       recente / nullif(base, 0) - 1 AS desvio,
       abs(desvio) / any_value(sensitivity) AS normalizado
FROM aged JOIN {{signal_rules}} USING (sinal)
GROUP BY tag, sinal, ultima_leitura
