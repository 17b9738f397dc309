WITH machines AS (
    SELECT equipamento_tag, avg(epoch_us(data_conclusao) - epoch_us(data_inicio)) / 3.6e9 AS mttr, count(*) AS ordens
    FROM work_orders
    WHERE status = 'CONCLUIDA' AND data_inicio IS NOT NULL AND data_conclusao IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY mttr DESC, equipamento_tag)::INT AS posicao, * FROM machines QUALIFY posicao <= 10
