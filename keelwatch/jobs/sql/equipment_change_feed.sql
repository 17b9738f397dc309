WITH advanced AS (SELECT * EXCLUDE (commit_version) FROM {{stream_sync_continuous}})
SELECT *, if(tag IN (SELECT tag FROM equipment), 'update_postimage', 'insert') AS change_type
FROM (FROM advanced EXCEPT FROM equipment)
UNION ALL
SELECT *, if(tag IN (SELECT tag FROM advanced), 'update_preimage', 'delete')
FROM (FROM equipment EXCEPT FROM advanced)
