-- The downtime of each concluded order, and whether it is old enough to learn from.
SELECT id, horas_indisponivel::DOUBLE AS hours, data_conclusao < TIMESTAMPTZ '2025-01-01' AS past
FROM work_orders
WHERE status = 'CONCLUIDA' AND past IS NOT NULL AND hours IS NOT NULL
