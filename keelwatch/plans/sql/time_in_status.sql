WITH stays AS (
    SELECT entidade, para_status AS status,
           (lead(epoch_us(criado_em)) OVER (PARTITION BY entidade, entidade_id ORDER BY criado_em, id)
               - epoch_us(criado_em)) / 3.6e9 AS hours
    FROM {{judged_events}}
    WHERE para_status IS DISTINCT FROM status_anterior
)
SELECT entidade, status, count(hours) AS encerradas, count(*) FILTER (hours IS NULL) AS em_curso,
       avg(hours) AS media_horas, median(hours) AS mediana_horas, max(hours) AS maximo_horas
FROM stays
GROUP BY ALL
