SELECT row_number() OVER (ORDER BY health_score, tag)::INT AS posicao, tag, nome, unidade, health_score, risco,
       principal_sinal
FROM {{scored_machines}}
QUALIFY posicao <= 5
