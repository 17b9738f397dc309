SELECT unidade, tipo, count(*) AS equipamentos,
       if(unidade IS NULL, NULL, dense_rank() OVER (ORDER BY strip_accents(lower(unidade)) NULLS LAST, unidade))::INT
           AS posicao_unidade
FROM equipment
GROUP BY unidade, tipo
