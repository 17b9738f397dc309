SELECT p.id, p.numero, p.status, validade_fim,
       (epoch_us(TIMESTAMPTZ '2025-06-30 18:00:00Z') - epoch_us(validade_fim)) / 3.6e9 AS horas_vencida,
       unidade, equipamento_tag
FROM work_permits p LEFT JOIN work_orders o ON o.id = ordem_id
WHERE p.status IN ('APROVADA', 'EM_EXECUCAO') AND horas_vencida > 0
