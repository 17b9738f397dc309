WITH stored AS (
    SELECT 'OS' AS entidade, id AS entidade_id, status AS status_tabela FROM work_orders
    UNION ALL
    SELECT 'PT', id, status FROM work_permits
),
logged AS (
    SELECT entidade, entidade_id, last(para_status ORDER BY criado_em, id) AS status_log
    FROM {{judged_events}}
    WHERE entidade IN ('OS', 'PT')
    GROUP BY ALL
)
SELECT entidade, entidade_id,
       CASE WHEN status_log IS NULL THEN 'no_history' WHEN status_tabela IS NULL THEN 'no_row' ELSE 'mismatch' END
           AS problema,
       status_tabela, status_log
FROM stored FULL JOIN logged USING (entidade, entidade_id)
WHERE status_tabela IS DISTINCT FROM status_log
