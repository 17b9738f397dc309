-- All durations per query and minute, and per query, of which the latency percentiles are estimates.
SELECT consulta, epoch(date_trunc('minute', ts)) AS minute, list(ms) AS samples
FROM query_latency
WHERE ok AND isfinite(ms)
GROUP BY consulta, ROLLUP (minute)
