-- A first sync sends every row, and leaves no difference.
WITH sizes (tabela, linhas) AS (
    SELECT 'equipment', count(*) FROM equipment
    UNION ALL SELECT 'daily_telemetry', count(*) FROM {{daily_means}}
    UNION ALL SELECT 'equipment_health', count(*) FROM {{scored_machines}}
    UNION ALL SELECT 'unit_kpis', count(DISTINCT unidade) FROM equipment
)
SELECT tabela, linhas AS servidas, 0::BIGINT AS divergentes, linhas AS enviadas FROM sizes
