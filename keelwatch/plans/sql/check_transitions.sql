WITH events AS {{judged_events}}
SELECT id, problema, entidade, entidade_id, status_anterior, de_status, para_status
FROM (
    SELECT *, 'illegal_move' AS problema FROM events WHERE NOT legal
    UNION ALL
    SELECT *, 'missing_start' FROM events WHERE status_anterior IS NULL AND de_status IS NOT NULL
    UNION ALL
    SELECT *, 'broken_chain' FROM events
    WHERE status_anterior IS NOT NULL AND de_status IS DISTINCT FROM status_anterior
)
