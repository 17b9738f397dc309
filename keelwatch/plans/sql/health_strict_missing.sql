SELECT tag, coalesce(sinais_ausentes, 4)::INT AS sinais_ausentes, pior_desvio,
       if(sinais_ausentes = 0, health_score, NULL) AS health_score, if(sinais_ausentes = 0, risco, NULL) AS risco
FROM equipment LEFT JOIN {{scored_machines}} USING (tag)
