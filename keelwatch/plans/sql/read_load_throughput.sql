WITH windows AS (
    SELECT time_bucket(INTERVAL 10 SECOND, ts) AS inicio, list(ms ORDER BY ms) FILTER (ok AND isfinite(ms)) AS sorted,
           count(*) FILTER (NOT ok) AS erros
    FROM query_latency
    GROUP BY ALL
)
SELECT inicio, coalesce(len(sorted), 0) / 10 AS consultas_por_s, coalesce(sorted[len(sorted) // 2 + 1], 0) AS p50_ms,
       coalesce(sorted[len(sorted) * 95 // 100 + 1], 0) AS p95_ms, erros
FROM windows
