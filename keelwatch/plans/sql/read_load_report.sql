WITH queries AS (
    SELECT consulta, list(ms ORDER BY ms) FILTER (ok AND isfinite(ms)) AS sorted, count(*) FILTER (NOT ok) AS erros
    FROM query_latency
    GROUP BY ALL
)
SELECT consulta, coalesce(len(sorted), 0) AS execucoes, erros,
       round(list_avg(sorted)::DECIMAL(30, 9), 1)::DOUBLE AS media_ms,
       round(list_median(sorted)::DECIMAL(30, 9), 1)::DOUBLE AS mediana_ms,
       round(sorted[execucoes // 2 + 1]::DECIMAL(30, 9), 1)::DOUBLE AS p50_ms,
       round(sorted[execucoes * 95 // 100 + 1]::DECIMAL(30, 9), 1)::DOUBLE AS p95_ms
FROM queries
