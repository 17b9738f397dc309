SELECT tag, health_score, principal_sinal, recomendacao FROM {{scored_machines}}
