SELECT id, equipamento_tag, o.tipo,
       count(*) FILTER (is_before) AS leituras_antes, count(*) FILTER (is_after) AS leituras_depois,
       avg(vibracao_mm_s) FILTER (is_before) AS vibracao_antes,
       avg(vibracao_mm_s) FILTER (is_after) AS vibracao_depois,
       vibracao_depois / nullif(vibracao_antes, 0) AS razao
FROM (
    SELECT id, equipamento_tag, work_orders.tipo, vibracao_mm_s,
           leitura_em >= data_inicio - INTERVAL 24 HOUR AND leitura_em < data_inicio AS is_before,
           leitura_em > data_conclusao AND leitura_em <= data_conclusao + INTERVAL 24 HOUR AS is_after
    FROM work_orders JOIN {{clean_readings}} ON tag = equipamento_tag
    WHERE status = 'CONCLUIDA' AND vibracao_mm_s IS NOT NULL
) o
GROUP BY id, equipamento_tag, o.tipo
HAVING leituras_antes > 0 AND leituras_depois > 0
