FROM {{listed_orders}} WHERE posicao <= 25
UNION ALL BY NAME
SELECT count(*) AS total, count(*) AS paginas FROM work_orders HAVING total = 0
