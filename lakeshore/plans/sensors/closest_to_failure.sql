SELECT * FROM {{engine_features}} f ORDER BY rul NULLS LAST, source_file, unit, cycle LIMIT 5
