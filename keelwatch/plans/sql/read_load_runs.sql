WITH minutes AS (
    SELECT minute, minute - lag(minute) OVER (ORDER BY minute) > INTERVAL 5 MINUTE AS after_a_pause
    FROM (SELECT DISTINCT date_trunc('minute', ts) AS minute FROM query_latency)
),
numbered AS (SELECT minute, count(*) FILTER (after_a_pause) OVER (ORDER BY minute) AS run FROM minutes),
runs AS (
    SELECT min(ts) AS inicio, max(ts) AS fim, count(DISTINCT conexao) AS conexoes, count(*) FILTER (NOT ok) AS erros,
           list(ms ORDER BY ms) FILTER (ok AND isfinite(ms)) AS sorted
    FROM query_latency JOIN numbered ON minute = date_trunc('minute', ts)
    GROUP BY run
)
SELECT inicio, fim, conexoes, coalesce(len(sorted), 0) AS execucoes, erros,
       execucoes / nullif(epoch(fim - inicio), 0) AS consultas_por_s,
       sorted[execucoes // 2 + 1] AS p50_ms, sorted[execucoes * 95 // 100 + 1] AS p95_ms
FROM runs
