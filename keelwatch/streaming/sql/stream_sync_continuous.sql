SELECT * EXCLUDE (change_type, commit_ts)
FROM (
    FROM (FROM equipment UNION ALL BY NAME FROM equipment_changes)
    WHERE change_type IS NULL OR change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY tag
        ORDER BY commit_version DESC NULLS LAST, list_position(['update_postimage', 'insert', 'delete'], change_type)
    ) = 1
)
WHERE change_type IS DISTINCT FROM 'delete'
