WITH RECURSIVE clipping AS (
    (
        SELECT 0 AS pass, tag, sinal, valor
        FROM {{signal_values}}
        QUALIFY valor IS NOT NULL AND max(leitura_em) OVER (PARTITION BY tag) - leitura_em > INTERVAL 10 DAY
    )
    UNION ALL
    SELECT pass + 1, tag, sinal, valor
    FROM clipping
    WHERE pass < 10
    WINDOW series AS (PARTITION BY tag, sinal)
    QUALIFY min(valor) OVER series = max(valor) OVER series
         OR abs(valor - avg(valor) OVER series) <= 3.000000003 * stddev_samp(valor) OVER series
)
SELECT tag, sinal, count(*) FILTER (pass = 10) AS mantidas, count(*) FILTER (pass = 0) - mantidas AS descartadas,
       avg(valor) FILTER (pass = 10) AS base, avg(valor) FILTER (pass = 0) AS base_bruta
FROM clipping
GROUP BY tag, sinal
