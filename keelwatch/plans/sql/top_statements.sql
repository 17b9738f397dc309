SELECT row_number() OVER (ORDER BY sum(ms) DESC, statement)::INT AS posicao, statement[:90] AS texto,
       count(*) AS chamadas, round(avg(ms)::DECIMAL(30, 9), 2)::DOUBLE AS media_ms,
       round((sum(ms) / 1000)::DECIMAL(30, 9), 1)::DOUBLE AS total_s
FROM (SELECT *, regexp_replace(comando, '[[:space:]]+', ' ', 'g') AS statement FROM query_latency)
WHERE ok AND isfinite(ms) AND comando IS NOT NULL
GROUP BY statement
QUALIFY posicao <= 10
