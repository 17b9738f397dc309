SELECT * EXCLUDE (commit_version) FROM {{stream_sync_continuous}}
