WITH numbered AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM work_orders) + row_number() OVER (ORDER BY data_abertura, linha) AS id
    FROM order_imports
    WHERE linha NOT IN (SELECT linha FROM {{check_import_domains}} WHERE regra IN ('required', 'enum'))
      AND solicitante_id IN (SELECT id FROM people)
      AND (isnan(horas_indisponivel) OR abs(horas_indisponivel) > 999999.99) IS NOT TRUE
)
SELECT linha, id, format('OS-2025-{:06d}', id) AS numero, equipamento_tag, status, data_abertura,
       horas_indisponivel::VARCHAR::DECIMAL(8, 2) AS horas_indisponivel, 1 AS version,
       coalesce(data_conclusao, data_inicio, data_abertura) AS atualizado_em
FROM numbered
