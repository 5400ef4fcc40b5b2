SELECT 'raw' AS layer, count(*)::BIGINT AS rows FROM {{cycle_files_load}} r
UNION ALL SELECT 'staging', count(*)::BIGINT FROM {{cycle_staging}} s
UNION ALL SELECT 'features', count(*)::BIGINT FROM {{engine_features}} f
