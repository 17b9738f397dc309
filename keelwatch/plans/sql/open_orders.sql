-- The orders that are still to be done.
SELECT * FROM work_orders WHERE status NOT IN ('CONCLUIDA', 'CANCELADA')
