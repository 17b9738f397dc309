SELECT tag, unidade, health_score, risco, prob_falha_30d, os_corretivas_abertas, ultima_leitura, atualizado_em
FROM {{scored_machines}}
