-- The full health record of every machine in the master that has readings.
WITH signals AS (
    SELECT tag, ultima_leitura, 4 - count(normalizado) AS sinais_ausentes, max(normalizado) AS pior_desvio,
           avg(normalizado) AS mean_severity,
           first({'label': label, 'advice': advice, 'drift': desvio} ORDER BY normalizado DESC, place)
               FILTER (normalizado IS NOT NULL) AS worst
    FROM {{signal_deviation}} JOIN {{signal_rules}} USING (sinal)
    GROUP BY ALL
),
counted AS (
    SELECT *, (SELECT count(*) FROM {{open_orders}} o WHERE o.tipo = 'CORRETIVA' AND o.equipamento_tag = tag)
                  AS os_corretivas_abertas
    FROM signals JOIN equipment USING (tag)
)
SELECT tag, nome, unidade, ultima_leitura, os_corretivas_abertas, sinais_ausentes, pior_desvio,
       60 * pior_desvio + 15 * mean_severity + 5 * os_corretivas_abertas AS penalty,
       if(sinais_ausentes > 0, 100, round(greatest(100 - penalty, 0)::DECIMAL(13, 10), 1)::DOUBLE) AS health_score,
       CASE WHEN health_score >= 80 THEN 'BAIXO' WHEN health_score >= 60 THEN 'MEDIO'
            WHEN health_score >= 40 THEN 'ALTO' ELSE 'CRITICO' END AS risco,
       exp((45 - health_score) / 8) AS odds,
       round(odds / (1 + odds), 3) AS prob_falha_30d,
       if(pior_desvio < 0.15, 'Operação dentro da linha de base',
          format('{} {:,}% {} da linha de base', worst.label, round_even(100 * abs(worst.drift), 0)::BIGINT,
                 if(worst.drift < 0, 'abaixo', 'acima'))) AS principal_sinal,
       if(risco = 'BAIXO', 'Manter o plano de manutenção preventiva', worst.advice) AS recomendacao,
       TIMESTAMPTZ '2025-06-30 18:00:00Z' AS atualizado_em
FROM counted
