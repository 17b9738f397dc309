-- The machines heard from by the cutoff, and whether each got a corrective order in the week after it.
WITH failures AS (
    SELECT equipamento_tag FROM work_orders
    WHERE tipo = 'CORRETIVA'
      AND data_abertura > TIMESTAMPTZ '2025-06-23 18:00:00Z' AND data_abertura <= TIMESTAMPTZ '2025-06-30 18:00:00Z'
)
SELECT DISTINCT tag, tag IN (FROM failures) AS falhou
FROM telemetry SEMI JOIN equipment USING (tag)
WHERE leitura_em <= TIMESTAMPTZ '2025-06-23 18:00:00Z' AND recebido_em <= TIMESTAMPTZ '2025-06-23 18:00:00Z'
ORDER BY tag
