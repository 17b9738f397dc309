SELECT tag, sinal, count(*) AS dias, min(valor) AS minimo, max(valor) AS maximo, avg(valor) AS media,
       last(valor ORDER BY data) AS ultimo
FROM {{daily_means}} UNPIVOT (valor FOR sinal IN (vibracao_mm_s, temperatura_c, pressao_bar, corrente_a))
GROUP BY ALL
