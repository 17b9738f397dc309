SELECT entidade, entidade_id, last(para_status ORDER BY criado_em, id) AS status, count(*) AS eventos,
       count(*) FILTER (NOT legal) AS ilegais, count(*) FILTER (de_status IS DISTINCT FROM status_anterior) AS quebras
FROM {{judged_events}}
GROUP BY ALL
