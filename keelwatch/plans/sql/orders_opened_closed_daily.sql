WITH local_days AS (
    SELECT timezone('America/Sao_Paulo', data_abertura)::DATE AS opened,
           timezone('America/Sao_Paulo', data_conclusao)::DATE AS closed
    FROM work_orders
)
SELECT data, (SELECT count(*) FROM local_days WHERE opened = data) AS abertas,
       (SELECT count(*) FROM local_days WHERE closed = data) AS concluidas
FROM (SELECT DATE '2025-06-01' + unnest(range(30))::INT AS data)
