WITH deciding AS (
    FROM (FROM equipment UNION ALL BY NAME FROM equipment_changes)
    WHERE change_type IS NULL OR change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY tag, commit_version ORDER BY list_position(['update_postimage', 'insert', 'delete'], change_type)
    ) = 1
),
effective AS (
    SELECT *, if(change_type = 'delete', NULL, struct_pack(
        nome, tipo, unidade, sistema, criticidade, fabricante, modelo, potencia_kw, data_instalacao
    )) AS machine
    FROM deciding
    QUALIFY machine IS DISTINCT FROM lag(machine) OVER (PARTITION BY tag ORDER BY commit_version NULLS FIRST)
)
SELECT tag, nome, tipo, unidade, sistema, criticidade, fabricante, modelo, potencia_kw, data_instalacao,
       commit_version AS desde_versao, commit_ts AS valido_desde,
       lead(commit_version) OVER versions AS ate_versao, lead(commit_ts) OVER versions AS valido_ate
FROM effective
WINDOW versions AS (PARTITION BY tag ORDER BY commit_version NULLS FIRST)
QUALIFY machine IS NOT NULL
